"""Time-based partition pruning that avoids listing the contents of irrelevant partitions."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from urllib.parse import unquote
from zoneinfo import ZoneInfo

from terracetalk.storage.files import Folder
from terracetalk.windows import DAY, HOUR, MICROSECOND, as_utc

# The partition value that Spark and Hive use for nulls.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# The largest UTC offset of any time zone.
MAX_ZONE_OFFSET = timedelta(hours=14)

_COMPACT_DATE = re.compile(r"^(\d{4})(\d\d)(\d\d)\b")
_PERIOD = re.compile(r"(19|20)\d\d(-\d\d?){0,3}")

# The raw value of each partition column, as it appears in the directory name.
Partition = tuple[str, ...]
# Tests whether any timestamp in an inclusive range matches the query.
PeriodPredicate = Callable[[datetime, datetime], bool]


@dataclass(frozen=True)
class TimePartitions:
    """Nested partition ``columns`` encoding a year, month, day or hour in the time zone ``zone``.

    Examples are ``dt=2024-01-28``, ``dt=20240128/hour=9`` and ``year=2024/month=01/day=28``.
    If ``zone`` is unset, pruning is conservative so that no rows are missed in any time zone.
    Partitions with unparseable values are always included; the null partition is always excluded.
    """

    columns: Sequence[str]
    zone: str | None = None

    def path(self, partition: Partition) -> str:
        return "/".join(
            f"{column}={value}" for column, value in zip(self.columns, partition)
        )

    def below(self, table_dir: Folder, partition: Partition = ()) -> list[Partition]:
        """List the immediate child partitions, or none if the table uses a different layout."""
        names = table_dir.names_like(self.path((*partition, "*")))
        return [(*partition, name.partition("=")[2]) for name in names]

    def last(self, table_dir: Folder) -> Partition:
        """Return the lexicographically last partition, using one directory listing per level."""
        partition = ()
        for _ in self.columns:
            partition = max(self.below(table_dir, partition), default=partition)
        return partition

    def chosen(
        self, table_dir: Folder, predicate: PeriodPredicate, prefix: Partition = ()
    ) -> list[Partition]:
        """List the partitions that may match ``predicate``, without traversing the others."""
        if len(prefix) == len(self.columns):
            return [prefix]
        children = self.below(table_dir, prefix)
        if not children and table_dir.names_like(f"{self.path(prefix)}/[^_.]*"):
            raise ValueError(
                f"{table_dir / self.path(prefix)} lacks {self.columns[len(prefix)]}="
            )
        candidates = (
            partition for partition in children if self.can_hold(partition, predicate)
        )
        return [
            leaf
            for partition in candidates
            for leaf in self.chosen(table_dir, predicate, partition)
        ]

    def can_hold(self, partition: Partition, predicate: PeriodPredicate) -> bool:
        try:
            start, end = _parse_local_period(partition)
        except ValueError:
            return NULL_PARTITION not in partition
        zone = ZoneInfo(self.zone or "UTC")
        margin = timedelta(0) if self.zone else MAX_ZONE_OFFSET
        # Local times repeat when DST ends; fold=1 extends the period to the later occurrence.
        max_time = (end - MICROSECOND + margin).replace(tzinfo=zone, fold=1)
        return predicate(
            as_utc((start - margin).replace(tzinfo=zone)), as_utc(max_time)
        )


def _parse_local_period(partition: Partition) -> tuple[datetime, datetime]:
    period_str = _COMPACT_DATE.sub(r"\1-\2-\3", unquote("-".join(partition)))
    if not _PERIOD.fullmatch(period_str):
        raise ValueError(f"{period_str} is no year, month, day or hour")
    match list(map(int, period_str.split("-"))):
        case [year]:
            return datetime(year, 1, 1), datetime(year + 1, 1, 1)
        case [year, month]:
            return datetime(year, month, 1), datetime(
                year + month // 12, month % 12 + 1, 1
            )
        case parts:
            return datetime(*parts), datetime(*parts) + (
                DAY if len(parts) == 3 else HOUR
            )

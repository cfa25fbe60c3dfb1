"""A day-partitioned Parquet mirror of the source, so that reports read only the data they need.

Rows are stored in immutable segments at ``{table}/load={id}/row_day={day}``. Tweets are partitioned
by the UTC date of ``tweet_date``; links and sentiments by their UTC arrival date. Each version is a
small manifest file that lists the segments of all tables and their arrival watermark, so the tables
are committed atomically. A mirror supports only one writer at a time.

The manifest stores each segment's primary and foreign key ranges. Given a time window, these ranges
are used to prune link and sentiment segments without opening any data files.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime
from functools import partial, reduce
from itertools import chain
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from terracetalk.concurrency import run_concurrently
from terracetalk.functions.calendar import utc_date
from terracetalk.operators.dealing import (
    repartition_by_keys,
    estimate_partitions_by_key,
)
from terracetalk.operators.joins import merge_ranges, id_band
from terracetalk.schemas import (
    ARRIVAL_TIME_COLUMNS,
    FACT_TABLES,
    LINKS,
    FOREIGN_KEYS,
    SOURCE_SCHEMAS,
    TWEETS,
)
from terracetalk.sources.literals import create_literal_df
from terracetalk.sources.partitions import NULL_PARTITION
from terracetalk.storage.files import COMPRESSION, Folder
from terracetalk.windows import MICROSECOND, TimeWindow

VERSIONS = "_versions"
# Coarse enough to limit a segment to a few hundred id bands, regardless of the id distribution.
BANDS_PER_E_FOLD = 8

PARTITION_TIME_COLUMNS = {
    table: ARRIVAL_TIME_COLUMNS[table] for table in FACT_TABLES
} | {TWEETS: "tweet_date"}
# Internal tables that record the ids deleted from the mirror.
TOMBSTONES = {TWEETS: "erased_tweets", LINKS: "erased_links"}

_SCHEMAS = SOURCE_SCHEMAS | dict.fromkeys(
    TOMBSTONES.values(), StructType().add("id", LongType())
)

# Paths of the segments written by this process. It must not delete any others.
_owned_segments: set[str] = set()


@dataclass(frozen=True)
class Segment:
    """A table's rows for one load and day. ``day`` is the raw partition value from the path."""

    table: str
    load: str
    day: str
    ids: Sequence[Sequence[int]] = ()
    parent_ids: Sequence[Sequence[int]] = ()

    @property
    def folder(self) -> str:
        return f"{self.table}/load={self.load}/row_day={self.day}"

    def lies_in(self, window: TimeWindow) -> bool:
        """Return whether the segment's day overlaps ``window``."""
        return (
            str(window.start.date())
            <= self.day
            <= str((window.end - MICROSECOND).date())
        )


@dataclass(frozen=True)
class DayCount:
    """Row and id statistics for one table and day, aggregated across segments."""

    table: str
    day: str
    row_count: int
    id_count: int
    max_id: int | None

    @property
    def row_day(self) -> date | None:
        return None if self.day == NULL_PARTITION else date.fromisoformat(self.day)


@dataclass(frozen=True)
class Mirror:
    """One version of a mirror, containing the facts that arrived before the watermark ``mark``."""

    path: str
    version: int = 0
    mark: datetime | None = None
    tables: Sequence[str] = ()
    pieces: Sequence[Segment] = ()
    days: Sequence[DayCount] = ()

    @classmethod
    def latest(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest published version, or the empty version 0 if there is none."""
        manifests = Folder(spark, path).names(VERSIONS)
        return cls(path).at_version(
            spark, int(manifests[-1].removesuffix(".json")) if manifests else 0
        )

    def at_version(self, spark: SparkSession, version: int) -> Self:
        if version == 0:
            return type(self)(self.path)
        manifest = json.loads(
            Folder(spark, self.path).read_text(_version_file(version))
        )
        return type(self)(
            self.path,
            version,
            datetime.fromisoformat(manifest["mark"]),
            manifest["tables"],
            [Segment(**segment) for segment in manifest["pieces"]],
            [DayCount(**stats) for stats in manifest["days"]],
        )

    def during(self, windows: tuple[TimeWindow, ...]) -> Self:
        """Prune to the tweet segments overlapping ``windows`` and those that may reference them."""
        segments = [
            s for s in self.pieces if s.table != TWEETS or any(map(s.lies_in, windows))
        ]
        for table, (_, parent) in FOREIGN_KEYS.items():
            id_ranges = merge_ranges(
                chain.from_iterable(s.ids for s in segments if s.table == parent)
            )
            segments = [
                s
                for s in segments
                if s.table != table or _ranges_overlap(s.parent_ids, id_ranges)
            ]
        return replace(self, pieces=segments)

    def columns(self, spark: SparkSession, table: str) -> list[str]:
        return _SCHEMAS[table].names if table in self.tables else []

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return self.read_with_places(spark, table).drop("load", "row_day")

    def read_with_places(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table, including its ``load`` and ``row_day`` partition columns."""
        if table not in self.tables:
            raise FileNotFoundError(f"the mirror in {self.path} has no table {table}")
        schema = StructType(list(_SCHEMAS[table]))
        schema.add("load", "string").add("row_day", "string")
        paths = [
            f"{self.path}/{segment.folder}"
            for segment in self.pieces
            if segment.table == table
        ]
        if not paths:
            return create_literal_df(spark, [], schema)
        reader = spark.read.schema(schema).option("basePath", f"{self.path}/{table}")
        return reader.parquet(*paths).fillna({"row_day": NULL_PARTITION})

    def publish(
        self,
        spark: SparkSession,
        added_dfs: Mapping[str, DataFrame],
        removed_segments: Iterable[Segment],
        mark: datetime,
        rebalance: bool = True,
    ) -> Self:
        """Write each table's rows in ``added_dfs``, then commit a new version that includes them.

        Disable ``rebalance`` to skip the shuffle for rows read from the mirror's own segments.
        """
        load_id = uuid.uuid4().hex
        removed = {segment.folder: segment for segment in removed_segments}
        pending = replace(self, tables=sorted({*self.tables, *added_dfs}))
        write_tasks = {
            f"{table}_{load_id}": partial(pending._write, table, load_id, df, rebalance)
            for table, df in added_dfs.items()
        }
        added = [
            s
            for future in run_concurrently(spark, write_tasks).values()
            for s in future.result()
        ]
        segments = [
            *(segment for segment in self.pieces if segment.folder not in removed),
            *added,
        ]
        changed_days = {
            (segment.table, segment.day) for segment in (*added, *removed.values())
        }
        to_recount = replace(
            pending, pieces=[s for s in segments if (s.table, s.day) in changed_days]
        )
        unchanged_stats = [
            stats for stats in self.days if (stats.table, stats.day) not in changed_days
        ]
        manifest = {
            "mark": mark.isoformat(),
            "tables": pending.tables,
            "pieces": list(map(asdict, segments)),
            "days": list(map(asdict, unchanged_stats + to_recount._count_days(spark))),
        }
        Folder(spark, self.path).write_text(
            _version_file(self.version + 1), json.dumps(manifest)
        )
        return self.at_version(spark, self.version + 1)

    def unused_folders(
        self, spark: SparkSession, tables: Iterable[str] | None = None
    ) -> list[str]:
        """List superseded or uncommitted segments, which the latest version does not reference."""
        folder = Folder(spark, self.path)
        latest = self.latest(spark, self.path)
        load_dirs = (
            f"{t}/{name}" for t in tables or latest.tables for name in folder.names(t)
        )
        segment_dirs = (
            f"{load_dir}/{name}"
            for load_dir in load_dirs
            for name in folder.names(load_dir)
        )
        referenced = {segment.folder for segment in latest.pieces}
        return [
            name
            for name in segment_dirs
            if name not in referenced and not name.endswith("/_SUCCESS")
        ]

    def sweep(self, spark: SparkSession) -> list[str]:
        """Delete the unreferenced fact table segments written by this process.

        Returns the paths of unreferenced segments from earlier runs, which are left for the
        operator to clean up.
        """
        folder = Folder(spark, self.path)
        unowned_paths = []
        for name in self.unused_folders(spark, FACT_TABLES):
            if folder / name in _owned_segments:
                folder.discard(name)
            else:
                unowned_paths.append(folder / name)
        return unowned_paths

    def _write(
        self, table: str, load_id: str, df: DataFrame, rebalance: bool
    ) -> list[Segment]:
        folder = Folder(df.sparkSession, self.path)
        day_col = (
            utc_date(PARTITION_TIME_COLUMNS[table])
            if table in PARTITION_TIME_COLUMNS
            else F.lit(None).cast("date")
        )
        with_day_df = df.withColumn("row_day", day_col)
        # Rebalancing splits large day partitions across files and writes small ones as one file.
        output_df = (
            with_day_df.hint("rebalance", "row_day") if rebalance else with_day_df
        )
        writer = output_df.write.partitionBy("row_day")
        writer.parquet(folder / f"{table}/load={load_id}", compression=COMPRESSION)
        name_parts = (
            name.partition("=") for name in folder.names(f"{table}/load={load_id}")
        )
        segments = [
            Segment(table, load_id, day)
            for column, _, day in name_parts
            if column == "row_day"
        ]
        _owned_segments.update(folder / segment.folder for segment in segments)
        if table not in FACT_TABLES:
            return segments
        written_df = replace(self, pieces=segments).read_with_places(
            df.sparkSession, table
        )
        ranges = _compute_id_ranges(
            written_df, ["id", *FOREIGN_KEYS.get(table, ())[:1]]
        )
        return [
            replace(s, ids=ranges[s.day, 0], parent_ids=ranges[s.day, 1])
            for s in segments
        ]

    def _count_days(self, spark: SparkSession) -> list[DayCount]:
        id_dfs = (
            self.read_with_places(spark, table)
            .select(F.lit(table), "row_day", _SCHEMAS[table].names[0])
            .toDF("table", "day", "id")
            for table in self.tables
        )
        ids_df = reduce(DataFrame.union, id_dfs)
        by_day = repartition_by_keys(
            ids_df, estimate_partitions_by_key(ids_df, "id"), "id"
        ).groupBy("table", "day")
        counts_df = by_day.agg(F.count("*"), F.count_distinct("id"), F.max("id"))
        return [DayCount(*row) for row in sorted(counts_df.collect())]


def _version_file(version: int) -> str:
    return f"{VERSIONS}/{version:010d}.json"


def _compute_id_ranges(
    df: DataFrame, keys: list[str]
) -> dict[tuple[str, int], list[tuple[int, int]]]:
    """Compute merged ranges covering the values of each key column, by (day, key index)."""
    ids_df = df.select(
        "row_day", F.posexplode(F.array(*keys)).alias("key", "id")
    ).dropna()
    by_band = ids_df.groupBy("row_day", "key", id_band("id", BANDS_PER_E_FOLD))
    band_ranges = defaultdict(list)
    for day, key_index, _, min_id, max_id in by_band.agg(
        F.min("id"), F.max("id")
    ).collect():
        band_ranges[day, key_index].append((min_id, max_id))
    return defaultdict(
        list, {group: merge_ranges(ranges) for group, ranges in band_ranges.items()}
    )


def _ranges_overlap(
    ranges: Iterable[Sequence[int]], other_ranges: Sequence[Sequence[int]]
) -> bool:
    return any(
        low <= end and start <= high
        for low, high in ranges
        for start, end in other_ranges
    )

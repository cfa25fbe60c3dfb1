"""Source tables in a relational database, read over JDBC.

Every connection sees its own snapshot, as does every retried task. For consistent reads, a run
first pins the fact tables at a single high-water mark and applies it to all its queries. Rows that
arrive during the run are excluded from all of them.

Reads are partitioned across connections by id range, with boundaries taken from a random sample.
With time windows, tweet id ranges also partition the links and sentiments, so the database only
evaluates each connection's own share of the selection. The SQL uses the PostgreSQL dialect.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from itertools import pairwise
from typing import Self

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from terracetalk.schemas import (
    ARRIVAL_TIME_COLUMNS,
    FACT_TABLES,
    FOREIGN_KEYS,
    SOURCE_SCHEMAS,
    TWEETS,
)
from terracetalk.windows import TimeWindow, as_utc

SAMPLED_IDS_PER_RANGE = 400

IdRange = tuple[int | None, int | None]


@dataclass(frozen=True)
class Database:
    """A JDBC connection. The database's JDBC driver jar must be on Spark's classpath.

    ``options`` are Spark JDBC options such as ``user`` and ``password``. ``partitions`` is the
    number of id ranges read in parallel, which limits the connections per table.

    Fact rows are read if they arrived before the high-water mark: the database time at the first
    read minus ``settle``, a grace period for open transactions to commit, or ``mark`` if that is
    earlier. A table without arrival timestamps is instead read up to its maximum id as of the first
    read. ``since`` excludes fact rows that arrived earlier.

    ``windows`` are pushed down to the database, which selects the tweets dated within them along
    with their links and sentiments.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    partitions: int = 32
    fetch_size: int = 10_000
    windows: tuple[TimeWindow, ...] = ()
    since: datetime | None = None
    mark: datetime | None = None
    settle: timedelta = timedelta(minutes=1)
    # Query result cache. Filtered copies share it, so they use the same high-water mark.
    _answers: dict[str, list] = field(default_factory=dict, repr=False, compare=False)

    def unpinned(self) -> Self:
        """Return a copy with an empty cache, so a new run gets its own high-water mark."""
        return replace(self, _answers={})

    def during(self, windows: tuple[TimeWindow, ...]) -> Self:
        return replace(self, windows=windows)

    def columns(self, spark: SparkSession, table: str) -> list[str]:
        if table not in self._answers:
            self._answers[table] = self._reader(spark, dbtable=table).load().columns
        return self._answers[table]

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table in parallel and cast it to its declared types. Filters are pushed down."""
        predicates = self.range_conditions(spark, table)
        df = self._reader(spark).jdbc(self.url, table, predicates=predicates)
        available_columns = [
            column for column in SOURCE_SCHEMAS[table] if column.name in df.columns
        ]
        return df.select(
            *(F.col(column.name).cast(column.dataType) for column in available_columns)
        )

    def range_conditions(self, spark: SparkSession, table: str) -> list[str]:
        """Return one WHERE clause per JDBC partition. Every selected row matches exactly one."""
        boundaries = self._cuts(
            spark, TWEETS if self.windows and table in FOREIGN_KEYS else table
        )
        return [
            self._where(spark, table, id_range)
            for id_range in pairwise([None, *boundaries, None])
        ]

    def latest_mark(self, spark: SparkSession) -> datetime:
        """Return the latest safe high-water mark as of this run's first read."""
        return as_utc(self._present(spark)["clock"]) - self.settle

    def _cuts(self, spark: SparkSession, table: str) -> list[int]:
        key = SOURCE_SCHEMAS[table].names[0]
        from_clause = f"FROM {table} WHERE {self._where(spark, table, (None, None))}"
        (count_row,) = self._ask(spark, f"SELECT COUNT(*) AS selected {from_clause}")
        fraction = (
            self.partitions * SAMPLED_IDS_PER_RANGE / max(count_row["selected"], 1)
        )
        sample = self._ask(
            spark, f"SELECT {key} {from_clause} AND RANDOM() < {fraction}"
        )
        ids = sorted(row[key] for row in sample if row[key] is not None)
        boundary_indices = {
            len(ids) * i // self.partitions for i in range(self.partitions)
        }
        return sorted({ids[index] for index in boundary_indices if index})

    def _where(self, spark: SparkSession, table: str, id_range: IdRange) -> str:
        predicates = self._selection(spark, table, id_range)
        if self.since and table in FACT_TABLES:
            predicates.append(
                f"{ARRIVAL_TIME_COLUMNS[table]} >= {_timestamp_literal(self.since)}"
            )
        return " AND ".join(predicates) or "1 = 1"

    def _selection(
        self, spark: SparkSession, table: str, id_range: IdRange
    ) -> list[str]:
        if table not in FACT_TABLES:
            return _id_range_predicates(SOURCE_SCHEMAS[table].names[0], id_range)
        cutoff_filter = self._pin(spark, table)
        if not self.windows:
            return [cutoff_filter, *_id_range_predicates("id", id_range)]
        if table == TWEETS:
            return [
                cutoff_filter,
                f"({' OR '.join(map(_tweet_date_predicate, self.windows))})",
                *_id_range_predicates("id", id_range),
            ]
        foreign_key, parent = FOREIGN_KEYS[table]
        parent_filter = " AND ".join(self._selection(spark, parent, id_range))
        range_filters = (
            _id_range_predicates(foreign_key, id_range) if parent == TWEETS else []
        )
        return [
            cutoff_filter,
            *range_filters,
            f"{foreign_key} IN (SELECT id FROM {parent} WHERE {parent_filter})",
        ]

    def _pin(self, spark: SparkSession, table: str) -> str:
        """Return the predicate that excludes rows past the high-water mark."""
        snapshot = self._present(spark)
        if table in snapshot:
            return "1 = 0" if snapshot[table] is None else f"id <= {snapshot[table]}"
        arrival_column = ARRIVAL_TIME_COLUMNS[table]
        latest = self.latest_mark(spark)
        cutoff = min(as_utc(self.mark), latest) if self.mark else latest
        return f"({arrival_column} < {_timestamp_literal(cutoff)} OR {arrival_column} IS NULL)"

    def _present(self, spark: SparkSession) -> dict:
        """Return one snapshot of the ``clock`` and the max ids of tables without arrival times."""
        id_only_tables = [
            t
            for t in FACT_TABLES
            if ARRIVAL_TIME_COLUMNS[t] not in self.columns(spark, t)
        ]
        max_id_sql = "".join(
            f", (SELECT MAX(id) FROM {name}) AS {name}" for name in id_only_tables
        )
        return self._ask(spark, f"SELECT CURRENT_TIMESTAMP AS clock{max_id_sql}")[0]

    def _ask(self, spark: SparkSession, query: str) -> list[dict]:
        """Collect and cache a small query result. All threads in a run get the first one cached."""
        if query not in self._answers:
            rows = self._reader(spark, query=query).load().toArrow().to_pylist()
            self._answers.setdefault(query, rows)
        return self._answers[query]

    def _reader(self, spark: SparkSession, **options: str) -> DataFrameReader:
        settings = {
            "url": self.url,
            "fetchsize": str(self.fetch_size),
            **self.options,
            **options,
        }
        return spark.read.format("jdbc").options(**settings)


def _timestamp_literal(timestamp: datetime) -> str:
    return f"TIMESTAMP WITH TIME ZONE '{as_utc(timestamp)}'"


def _tweet_date_predicate(window: TimeWindow) -> str:
    return f"tweet_date >= {_timestamp_literal(window.start)} AND tweet_date < {_timestamp_literal(window.end)}"


def _id_range_predicates(column: str, id_range: IdRange) -> list[str]:
    low, high = id_range
    if low is None:
        return [] if high is None else [f"({column} < {high} OR {column} IS NULL)"]
    return [f"{column} >= {low}", *([] if high is None else [f"{column} < {high}"])]

"""Read source tables stored as Parquet files or directories named ``{table}.parquet``."""

from dataclasses import dataclass, replace
from datetime import datetime
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from terracetalk.schemas import FACT_TABLES, SOURCE_SCHEMAS, TWEETS
from terracetalk.sources.literals import create_literal_df
from terracetalk.sources.partitions import TimePartitions, PeriodPredicate
from terracetalk.storage.files import Folder
from terracetalk.windows import TimeWindow, as_utc


@dataclass(frozen=True)
class ParquetFolder:
    """A directory of Parquet tables that supports batch and streaming reads.

    Tweets may be partitioned by ``day_column``, the date of ``tweet_date``. Queries then list and
    read only the partitions that overlap ``windows``. Alternatively, tweets, links and sentiments
    may be partitioned by ``arrival_column``, the date of their arrival timestamp. Incremental reads
    then scan only the partitions between ``since`` and the watermark ``mark``.

    Either setting may specify nested partition columns, such as ``year/month/day``. Dates are in
    the time zone ``day_zone``; see :class:`TimePartitions`.
    """

    path: str
    day_column: str = "tweet_day"
    day_zone: str | None = None
    windows: tuple[TimeWindow, ...] = ()
    arrival_column: str = "arrival_day"
    since: datetime | None = None
    mark: datetime | None = None

    def location(self, table: str) -> str:
        return f"{self.path}/{table}.parquet"

    def during(self, windows: tuple[TimeWindow, ...]) -> Self:
        return replace(self, windows=windows)

    def columns(self, spark: SparkSession, table: str) -> list[str]:
        folder = Folder(spark, self.location(table))
        for layout, _ in self._layouts(table):
            if partition := layout.last(folder):
                return spark.read.parquet(folder / layout.path(partition)).columns
        return spark.read.parquet(folder.path).columns

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        layouts = self._layouts(table)
        for layout, predicate in layouts:
            if predicate and layout.below(Folder(spark, self.location(table))):
                return self._read_partitions(spark, table, layout, predicate)
        df = spark.read.schema(SOURCE_SCHEMAS[table]).parquet(self.location(table))
        return df.drop(*(column for layout, _ in layouts for column in layout.columns))

    def read_stream(self, spark: SparkSession, table: str, **options: str) -> DataFrame:
        # The streaming file source rejects a single file's path but accepts a glob that matches it.
        glob = f"{self.path}/{{{table}.parquet}}"
        return (
            spark.readStream.schema(SOURCE_SCHEMAS[table])
            .options(**options)
            .parquet(glob)
        )

    def _layouts(
        self, table: str
    ) -> list[tuple[TimePartitions, PeriodPredicate | None]]:
        """Return a table's candidate partition layouts, each with an optional pruning predicate."""
        by_date = TimePartitions(self.day_column.split("/"), self.day_zone)
        by_arrival = TimePartitions(self.arrival_column.split("/"), self.day_zone)
        if by_date.columns[0] == by_arrival.columns[0]:
            raise ValueError(
                f"{by_date.columns[0]} cannot stand for both date and arrival"
            )
        layouts = (
            [(by_date, self._is_dated if self.windows else None)]
            if table == TWEETS
            else []
        )
        if table in FACT_TABLES:
            layouts.append((by_arrival, self._has_arrived if self.mark else None))
        return layouts

    def _is_dated(self, min_time: datetime, max_time: datetime) -> bool:
        return any(
            min_time < window.end and window.start <= max_time
            for window in self.windows
        )

    def _has_arrived(self, min_time: datetime, max_time: datetime) -> bool:
        return min_time < as_utc(self.mark) and (
            self.since is None or as_utc(self.since) <= max_time
        )

    def _read_partitions(
        self,
        spark: SparkSession,
        table: str,
        layout: TimePartitions,
        predicate: PeriodPredicate,
    ) -> DataFrame:
        """Read matching partitions by path; with only a filter, Spark would list every file."""
        schema = SOURCE_SCHEMAS[table]
        folder = Folder(spark, self.location(table))
        if not (partitions := layout.chosen(folder, predicate)):
            return create_literal_df(spark, [], schema)
        partition_fields = (
            StructField(column, StringType()) for column in layout.columns
        )
        reader = spark.read.schema(StructType([*schema, *partition_fields])).option(
            "basePath", folder.path
        )
        df = reader.parquet(
            *(folder / layout.path(partition) for partition in partitions)
        )
        for column, values in zip(layout.columns, zip(*partitions)):
            df = df.filter(F.col(column).isin(sorted(set(map(unquote, values)))))
        return df.select(*schema.names)

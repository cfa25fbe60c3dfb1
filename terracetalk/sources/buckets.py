"""Source tables bucketed by their join keys.

Tweets and links are bucketed by tweet id, so fetches are deduplicated and joined to their links
without a shuffle. Sentiments are bucketed by link id, so they need no shuffle either: only the
links that pass a query's filters are shuffled for that join.

Adaptive query execution cannot split a bucket. Rows with a null key are therefore stored
separately, and a table with a skewed bucket is stored unbucketed and joined with a shuffle.
"""

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.schemas import FOREIGN_KEYS, SOURCE_SCHEMAS, TWEETS
from terracetalk.storage.files import Folder
from terracetalk.windows import TimeWindow

LAYOUT_FILE = "_buckets.json"
BUCKET_KEYS = {TWEETS: "id"} | {
    table: column for table, (column, _) in FOREIGN_KEYS.items()
}

# A bucket is skewed if its row count exceeds both SKEW_FACTOR times the mean and SKEW_MIN_ROWS.
SKEW_FACTOR = 2
SKEW_MIN_ROWS = 1000


@dataclass(frozen=True)
class StoredTable:
    """Table metadata. ``name`` is its folder, which backs a catalog table if ``buckets`` is set."""

    name: str
    buckets: int | None = None
    has_null_keys: bool = False


@dataclass(frozen=True)
class BucketedFolder:
    """A folder of stored tables. Bucketed ones are registered in the catalog, as Spark requires."""

    path: str
    tables: Mapping[str, StoredTable]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        layout = json.loads(Folder(spark, path).read_text(LAYOUT_FILE))
        return cls(
            path, {table: StoredTable(**metadata) for table, metadata in layout.items()}
        )

    def is_bucketed(self, *tables: str) -> bool:
        return all(self.tables[table].buckets for table in tables)

    def during(self, windows: tuple[TimeWindow, ...]) -> Self:
        return self

    def columns(self, spark: SparkSession, table: str) -> list[str]:
        return SOURCE_SCHEMAS[table].names if table in self.tables else []

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if table not in self.tables:
            raise FileNotFoundError(f"{self.path} has no table {table}")
        metadata = self.tables[table]
        schema = SOURCE_SCHEMAS[table]
        location = Folder(spark, self.path).absolute(metadata.name)
        if not metadata.buckets:
            return spark.read.schema(schema).parquet(location)
        name = _catalog_name(location)
        key = BUCKET_KEYS[table]
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {metadata.buckets} BUCKETS "
            f"LOCATION '{escaped_location}/keyed'"
        )
        if not metadata.has_null_keys:
            return spark.table(name)
        # A literal null key lets Spark prune this branch from any inner join on that key.
        null_key_rows = spark.read.schema(schema).parquet(f"{location}/unkeyed")
        return spark.table(name).union(
            null_key_rows.withColumn(key, F.lit(None).cast("long"))
        )


def write_table(
    rows: DataFrame, folder: Folder, table: str, buckets: int
) -> StoredTable:
    """Write a table under a unique name, bucketing it if it has a bucket key and is not skewed."""
    name = f"{table}_{uuid.uuid4().hex}"
    key = BUCKET_KEYS.get(table)
    location = folder.absolute(name)
    bucket_sizes = _bucket_sizes(rows, key, buckets) if key else {}
    null_key_count = bucket_sizes.pop(None, 0)
    skew_threshold = max(
        SKEW_FACTOR * sum(bucket_sizes.values()) / buckets, SKEW_MIN_ROWS
    )
    if key is None or max(bucket_sizes.values(), default=0) > skew_threshold:
        rows.write.parquet(location)
        return StoredTable(name)
    # Repartitioning and bucketing use the same hash, so each task writes one whole bucket.
    repartitioned = rows.filter(F.col(key).isNotNull()).repartition(buckets, key)
    writer = repartitioned.write.bucketBy(buckets, key).sortBy(key)
    writer.saveAsTable(_catalog_name(location), "parquet", path=f"{location}/keyed")
    if null_key_count:
        rows.filter(F.col(key).isNull()).write.parquet(f"{location}/unkeyed")
    return StoredTable(name, buckets, null_key_count > 0)


def _bucket_sizes(rows: DataFrame, key: str, buckets: int) -> dict[int | None, int]:
    bucket_id = F.when(F.col(key).isNotNull(), F.pmod(F.hash(key), buckets))
    return dict(rows.groupBy(bucket_id).count().collect())


def _catalog_name(location: str) -> str:
    """Derive the table name from its location, so a copied folder gets its own catalog entry."""
    return f"terracetalk_{uuid.uuid5(uuid.NAMESPACE_URL, location).hex}"

"""Maintain a deduplicated tweet table with the engagement counters from each tweet's latest fetch."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.functions.calendar import time_range_filters, utc_date
from terracetalk.operators.joins import range_pruned_semi_join
from terracetalk.schemas import TWEETS
from terracetalk.sources.tables import Source, open_tables
from terracetalk.storage.scratch import new_scratch_path
from terracetalk.storage.versioned import VersionedTable

COUNTER_COLUMNS = """
    tweet_id long, tweet_date timestamp, retweet_count long, like_count long, reply_count long,
    fetched_at timestamp, first_fetched_at timestamp
"""

# Deduplication keeps the entire fetch that sorts highest by these columns. Nulls sort lowest.
FETCH_PRECEDENCE = (
    "fetched_at",
    "like_count",
    "retweet_count",
    "reply_count",
    "tweet_date",
)


def counters_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the counters table, partitioned by first fetch date, which later fetches don't change."""
    return VersionedTable(spark, path, COUNTER_COLUMNS, utc_date("first_fetched_at"))


def upsert_fetches(target_table: VersionedTable, fetches: DataFrame) -> None:
    """Upsert tweet rows into the table. The operation is idempotent and independent of load order.

    Only the date partitions that contain, or will contain, a tweet in the batch are rewritten.
    """
    fetches = fetches.withColumn("first_fetched_at", F.col("fetched_at"))
    matched_rows = range_pruned_semi_join(target_table.read(), fetches, "tweet_id")
    affected_partitions = target_table.partitions_of(matched_rows.unionByName(fetches))
    merged = (
        target_table.read(affected_partitions)
        .unionByName(fetches)
        .groupBy("tweet_id")
        .agg(
            F.max(F.struct(*FETCH_PRECEDENCE)).alias("latest"),
            F.min("first_fetched_at").alias("first_fetched_at"),
        )
    )
    target_table.replace(
        merged.select("tweet_id", "latest.*", "first_fetched_at"), affected_partitions
    )


def tweet_counters_upsert(
    spark: SparkSession,
    source: Source,
    load_starts: Sequence[datetime] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert all tweet rows into the table, one load at a time, and return its contents."""
    tables = open_tables(spark, source)
    tables.verify([TWEETS], stamped=True)
    target_table = counters_table(
        spark, output_dir or new_scratch_path(spark, "tweet-counters")
    )
    for load_filter in time_range_filters("fetched_at", load_starts):
        upsert_fetches(target_table, tables.tweets.filter(load_filter))
    return target_table.read()

"""Approximate aggregations using mergeable sketches of bounded size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.functions.calendar import calendar_week, utc_date
from terracetalk.operators.entities import get_club_members
from terracetalk.operators.joins import skew_aware_join
from terracetalk.operators.mentions import (
    collapse_fetches,
    get_dated_tweets,
    get_entity_links,
    get_linked_tweets,
)
from terracetalk.sources.tables import Source, Tables, open_tables
from terracetalk.storage.scratch import new_scratch_path
from terracetalk.storage.versioned import VersionedTable

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
REACH_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# This many counters keep the count error below 0.1% of the day's links.
TRENDING_COUNTERS = 4096
TRENDING_SHARE = 0.0075


def reach_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of tweet sketches per team and day, partitioned by week."""
    schema = "team_name string, day date, tweets binary"
    return VersionedTable(spark, path, schema, calendar_week("day"))


def daily_reach_sketches(tables: Tables) -> DataFrame:
    """Build daily HLL sketches of tweets mentioning each club or its members, scored or not."""
    tweets = collapse_fetches(get_dated_tweets(tables), day=utc_date("tweet_date"))
    return (
        skew_aware_join(tables.links, tweets, "tweet_id")
        .join(get_club_members(tables.entities), "entity_id")
        .groupBy("team_name", "day")
        .agg(F.hll_sketch_agg("tweet_id", REACH_PRECISION).alias("tweets"))
    )


def estimate_reach(sketches: DataFrame, *periods: Column) -> DataFrame:
    """Merge daily sketches to estimate distinct tweets per club, overall or by ``periods``."""
    return sketches.groupBy("team_name", *periods).agg(
        F.count("*").alias("active_days"),
        F.hll_sketch_estimate(F.hll_union_agg("tweets")).alias("approx_tweets"),
    )


def approx_weekly_reach(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Store the daily sketches, and estimate each club's distinct tweets per week from them."""
    table = reach_table(spark, output_dir or new_scratch_path(spark, "daily-reach"))
    table.replace(daily_reach_sketches(open_tables(spark, source)), table.partitions)
    return estimate_reach(table.read(), calendar_week("day").alias("week_start"))


def approx_engagement_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each entity's median and tail engagement per tweet; reports only show the mean."""
    tables = open_tables(spark, source)
    tweets = get_linked_tweets(tables, tables.tweets, collapse_fetches)
    quantiles = F.percentile_approx(
        "peak_engagement", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        tweets.select("entity_id", "tweet_id", "peak_engagement")
        .distinct()
        .groupBy("entity_id")
        .agg(
            F.count("*").alias("tweet_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("peak_engagement").alias("max_engagement"),
        )
    )


def approx_trending_entities(spark: SparkSession, source: Source) -> DataFrame:
    """Find the most frequent entities in each day's incoming links, with approximate counts.

    Returns every entity with more than 1% of a day's links and none with less than 0.5%. Each task
    shuffles one frequent-items sketch per day instead of a count per entity.
    """
    max_trending = int(1 / TRENDING_SHARE) + 1
    top_entities = F.expr(
        f"approx_top_k(entity_id, {2 * max_trending}, {TRENDING_COUNTERS})"
    )
    return (
        get_entity_links(open_tables(spark, source))
        .groupBy(utc_date("linked_at").alias("link_day"))
        .agg(top_entities.alias("leaders"), F.count("*").alias("day_links"))
        .select(
            "link_day",
            F.inline("leaders").alias("entity_id", "approx_links"),
            "day_links",
        )
        .filter(F.col("approx_links") >= TRENDING_SHARE * F.col("day_links"))
    )

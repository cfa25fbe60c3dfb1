"""Audits of activity that the reports overcount or miss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.functions.calendar import next_cutoff, shift_timestamp
from terracetalk.functions.scores import total_engagement
from terracetalk.operators.entities import filter_by_leagues, get_league_members
from terracetalk.operators.joins import skew_aware_join
from terracetalk.operators.mentions import (
    get_dated_mentions,
    get_dated_tweets,
    join_mentions,
    sums,
)
from terracetalk.sources.tables import Source, open_tables
from terracetalk.windows import CUTOFF_HOUR, DAY, HOUR, TimeWindow

# Candidate grace periods after the cutoff for late-arriving data.
READINESS_DELAYS = {
    "ready_at_cutoff": 0 * HOUR,
    "ready_after_1h": HOUR,
    "ready_after_24h": DAY,
}


def engagement_fanout_audit(
    spark: SparkSession, source: Source, window: TimeWindow
) -> DataFrame:
    """Compare each entity's reported engagement with its engagement deduplicated by tweet."""
    return (
        get_dated_mentions(open_tables(spark, source), window)
        .groupBy("entity_id", "tweet_id")
        .agg(
            F.sum("mention_rows").alias("mention_rows"),
            F.lit(1).alias("tweet_count"),
            F.sum(total_engagement()).alias("reported_engagement"),
            F.max("peak_engagement").alias("once_engagement"),
        )
        .groupBy("entity_id")
        .agg(
            *sums(
                [
                    "mention_rows",
                    "tweet_count",
                    "reported_engagement",
                    "once_engagement",
                ]
            )
        )
        .withColumn(
            "overcount", F.col("reported_engagement") - F.col("once_engagement")
        )
    )


def late_arrival_impact(
    spark: SparkSession, source: Source, cutoff_hour: int = CUTOFF_HOUR
) -> DataFrame:
    """Count each reporting day's mentions fully ingested by the cutoff and by each grace period."""
    tables = open_tables(spark, source)
    tweets = (
        get_dated_tweets(tables)
        .groupBy(
            "tweet_id", next_cutoff("tweet_date", cutoff_hour).alias("window_end_utc")
        )
        .agg(F.min("fetched_at").alias("fetched_at"))
    )
    ready_at = F.greatest("fetched_at", "linked_at", "scored_at").alias("ready_at")
    ready_counts = (
        F.count_if(F.col("ready_at") < shift_timestamp("window_end_utc", delay)).alias(
            name
        )
        for name, delay in READINESS_DELAYS.items()
    )
    late_count = F.col("total_mentions") - F.col("ready_at_cutoff")
    return (
        join_mentions(tables.links, tables.sentiments, tweets)
        .select("window_end_utc", "link_id", "sentiment_id", ready_at)
        .distinct()
        .groupBy("window_end_utc")
        .agg(F.count("*").alias("total_mentions"), *ready_counts)
        .withColumn("missed_share", late_count / F.col("total_mentions"))
    )


def silent_entities(
    spark: SparkSession, source: Source, window: TimeWindow
) -> DataFrame:
    """Return league entities with no mentions in ``window``, with their last prior mention time.

    ``reason`` is ``unscored`` if tweets were linked to the entity but no link was scored, and
    ``unmentioned`` otherwise.
    """
    tables = open_tables(spark, source)
    tweet_date = F.col("tweet_date")
    tweets = (
        tables.tweets.filter(tweet_date < F.lit(window.end))
        .groupBy("tweet_id")
        .agg(
            F.bool_or(tweet_date >= F.lit(window.start)).alias("in_window"),
            F.max(F.when(tweet_date < F.lit(window.start), tweet_date)).alias(
                "posted_before"
            ),
        )
    )
    scored_links = (
        tables.sentiments.select("link_id").distinct().withColumn("scored", F.lit(True))
    )
    activity = (
        skew_aware_join(
            tables.about(filter_by_leagues(tables.entities)).links, tweets, "tweet_id"
        )
        .join(scored_links, "link_id", "left")
        .groupBy("entity_id")
        .agg(
            F.bool_or("in_window").alias("linked"),
            F.bool_or(F.col("in_window") & F.col("scored")).alias("mentioned"),
            F.max(F.when(F.col("scored"), F.col("posted_before"))).alias(
                "last_mention_at"
            ),
        )
    )
    reason = F.when(F.col("linked"), "unscored").otherwise("unmentioned")
    return (
        get_league_members(tables.entities)
        .join(activity, "entity_id", "left")
        .filter(~F.col("mentioned").eqNullSafe(True))
        .select(
            "league",
            "entity_id",
            "entity_name",
            reason.alias("reason"),
            "last_mention_at",
        )
    )

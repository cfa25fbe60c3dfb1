"""Mention metrics by tag, location and classifier confidence."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.functions.labels import NEGATIVE, OTHER, POSITIVE, has_valid_confidence
from terracetalk.functions.scores import net_sentiment, total_engagement
from terracetalk.functions.tags import tag_list
from terracetalk.operators.dealing import repartition_by_keys, estimate_partitions
from terracetalk.operators.entities import get_active_entities
from terracetalk.operators.labels import get_first_and_last_labels
from terracetalk.operators.mentions import (
    cross_entity_aggregates,
    get_dated_mentions,
    aggregate_per_tweet,
    sums,
)
from terracetalk.schemas import ENGAGEMENT_SUMS, MENTION_COUNTS
from terracetalk.sources.tables import Source, open_tables
from terracetalk.storage.scratch import store
from terracetalk.windows import TimeWindow

PLACE_COLUMNS = ("geo_country", "geo_state", "geo_city")

# Geographic hierarchy levels, indexed by the number of rolled-up columns.
GEO_LEVELS = ("city", "state", "country", "all")


def tag_metrics(spark: SparkSession, source: Source, window: TimeWindow) -> DataFrame:
    """Aggregate mentions of active entities by tag, for all tags at once.

    Additive metrics are pre-aggregated by entity before the join to tags. Only tweet IDs fan out
    row by row, because entities with the same tag can share tweets and need a distinct count.
    """
    tables = open_tables(spark, source)
    tags = F.array_distinct(F.array_compact(tag_list("tags")))
    entity_tags = get_active_entities(tables.entities).select(
        "entity_id", F.explode(tags).alias("tag_text")
    )
    sum_columns = MENTION_COUNTS + ENGAGEMENT_SUMS
    tweets = aggregate_per_tweet(get_dated_mentions(tables, window), "entity_id")
    tweets = store(tweets.select("entity_id", "tweet_id", *sum_columns))
    totals = store(
        tweets.groupBy("entity_id")
        .agg(F.count("*").alias("pairs"), *sums(sum_columns))
        .join(entity_tags.hint("merge"), "entity_id")
        .groupBy("tag_text")
        .agg(F.count("*").alias("entity_count"), *sums(["pairs", *sum_columns]))
    )
    num_partitions = estimate_partitions(
        spark, totals.agg(F.sum("pairs")).first()[0] or 0
    )
    tag_tweets = tweets.join(entity_tags.hint("merge"), "entity_id").select(
        "tag_text", "tweet_id"
    )
    return (
        repartition_by_keys(tag_tweets, num_partitions, *tag_tweets.columns)
        .distinct()
        .groupBy("tag_text")
        .agg(F.count("*").alias("tweet_count"))
        .join(totals, "tag_text")
        .select(
            "tag_text",
            "entity_count",
            "total_mentions",
            "positive_mentions",
            "negative_mentions",
            "tweet_count",
            total_engagement().alias("total_engagement"),
        )
    )


def geo_rollup(spark: SparkSession, source: Source, window: TimeWindow) -> DataFrame:
    """Roll up mentions of active entities by city, state and country, with a grand total."""
    tables = open_tables(spark, source)
    level = F.get(F.lit(list(GEO_LEVELS)), F.bit_count(F.grouping_id()))
    return (
        aggregate_per_tweet(get_dated_mentions(tables, window), "entity_id")
        .join(get_active_entities(tables.entities), "entity_id")
        .rollup(*PLACE_COLUMNS)
        .agg(level.alias("geo_level"), *cross_entity_aggregates())
        .select(
            "geo_level",
            *PLACE_COLUMNS,
            "entity_count",
            "total_mentions",
            "tweet_count",
            net_sentiment().alias("net_sentiment"),
        )
    )


def confidence_weighted_sentiment(
    spark: SparkSession, source: Source, window: TimeWindow
) -> DataFrame:
    """Compute confidence-weighted sentiment per entity from the latest label of each link.

    A link is usable if that label is recognised and its confidence is a valid probability.
    """
    mentions = get_dated_mentions(open_tables(spark, source), window)
    latest_labels = get_first_and_last_labels(mentions, "entity_id").select(
        "entity_id", "last.*"
    )
    is_usable = (F.col("label") != OTHER) & has_valid_confidence()

    def sum_confidence(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("confidence")).otherwise(0.0))

    shares = (
        F.try_divide(
            sum_confidence(is_usable & (F.col("label") == label)),
            sum_confidence(is_usable),
        ).alias(name)
        for name, label in {
            "positive_share": POSITIVE,
            "negative_share": NEGATIVE,
        }.items()
    )
    return latest_labels.groupBy("entity_id").agg(
        F.count("*").alias("scored_links"),
        F.count_if(is_usable).alias("usable_links"),
        sum_confidence(is_usable).alias("weight"),
        *shares,
    )

"""Predict which new tweets will go viral, defined as reaching the maximum engagement score."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.functions.labels import NEGATIVE, POSITIVE
from terracetalk.functions.scores import FULL_ENGAGEMENT, log_scale
from terracetalk.models.linear import fit_probability
from terracetalk.operators.joins import skew_aware_join
from terracetalk.operators.mentions import collapse_fetches, get_entity_links
from terracetalk.sources.tables import Source, Tables, open_tables
from terracetalk.storage.scratch import materialize
from terracetalk.windows import as_utc

# An entity's mean engagement lift ("pull") is smoothed with this many tweets of average engagement.
PRIOR_TWEETS = 10

FEATURES = (
    "mean_pull",
    "best_pull",
    "fame",
    "breadth",
    "positive_share",
    "negative_share",
)


def viral_tweet_model(
    spark: SparkSession, source: Source, train_before: datetime
) -> DataFrame:
    """Return the viral probability and actual outcome of tweets dated ``train_before`` or later.

    Features come from a tweet's sentiment labels and its entities' engagement in the training set.
    The engagement counts of later tweets are used only to compute ``is_viral``.
    """
    tables = open_tables(spark, source)
    tweets = materialize(
        collapse_fetches(tables.tweets)
        .filter(F.col("tweet_date").isNotNull())
        .select(
            "tweet_id",
            (F.col("tweet_date") < F.lit(as_utc(train_before))).alias("training"),
            (F.col("peak_engagement") >= FULL_ENGAGEMENT).alias("is_viral"),
            log_scale(F.col("peak_engagement")).alias("reach"),
        )
    )
    examples = materialize(
        tweets.join(_build_entity_features(tables, tweets), "tweet_id", "left")
        .join(_build_tone_features(tables), "tweet_id", "left")
        .drop("reach")
    )
    probability = fit_probability(
        examples.filter("training"), "is_viral", [*map(F.col, FEATURES)]
    )
    new_tweets = examples.filter(~F.col("training"))
    return new_tweets.select(
        "tweet_id", "is_viral", probability.alias("viral_probability")
    )


def _build_entity_features(tables: Tables, tweets: DataFrame) -> DataFrame:
    """Aggregate entity history per tweet. Training tweets use leave-one-out to avoid leakage."""
    (mean_reach,) = tweets.filter("training").agg(F.zeroifnull(F.avg("reach"))).first()
    own_lift = F.when(F.col("training"), F.col("reach") - mean_reach).otherwise(0.0)
    appearances = get_entity_links(tables).select("tweet_id", "entity_id").distinct()
    appearances = appearances.join(tweets, "tweet_id").withColumn("own_lift", own_lift)
    entity_stats = appearances.groupBy("entity_id").agg(
        F.sum("own_lift").alias("lift"), F.count_if("training").alias("tweets")
    )
    other_tweet_count = F.col("tweets") - F.col("training").cast("int")
    smoothed_lift = (F.col("lift") - F.col("own_lift")) / (
        other_tweet_count + PRIOR_TWEETS
    )
    return (
        skew_aware_join(appearances, entity_stats, "entity_id")
        .groupBy("tweet_id")
        .agg(
            F.avg(smoothed_lift).alias("mean_pull"),
            F.max(smoothed_lift).alias("best_pull"),
            F.log1p(F.max(other_tweet_count)).alias("fame"),
            F.log1p(F.count("*")).alias("breadth"),
        )
    )


def _build_tone_features(tables: Tables) -> DataFrame:
    shares = (
        F.avg(F.col("sentiment").eqNullSafe(label).cast("int")).alias(f"{label}_share")
        for label in (POSITIVE, NEGATIVE)
    )
    return (
        tables.links.join(tables.sentiments, "link_id").groupBy("tweet_id").agg(*shares)
    )

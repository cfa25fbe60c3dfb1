"""Regression of tweet engagement on sentiment and the number of entities mentioned."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.functions.scores import log_scale, net_sentiment
from terracetalk.operators.mentions import (
    collapse_fetches,
    count_mentions,
    get_entity_links,
    join_mentions,
)
from terracetalk.sources.tables import Source, Tables, open_tables

# Above this squared correlation, tone and breadth are treated as collinear.
COLLINEARITY_THRESHOLD = 0.999999


def engagement_drivers(
    spark: SparkSession, source: Source, min_tweets: int = 30
) -> DataFrame:
    """Fit a least-squares regression of log engagement on tone and breadth for each entity.

    ``tone`` is a tweet's net sentiment towards the entity and ``breadth`` is its entity count.
    With two predictors the fit has a closed form in means and covariances. Spark merges those
    across tasks, so an entity's tweets never have to be collected. The coefficients are null if a
    predictor is constant or the two are collinear.
    """
    tone_var = F.var_pop("tone")
    breadth_var = F.var_pop("breadth")
    predictor_cov = F.covar_pop("tone", "breadth")
    reach_tone_cov = F.covar_pop("reach", "tone")
    reach_breadth_cov = F.covar_pop("reach", "breadth")
    is_identifiable = (
        (F.min("tone") < F.max("tone"))
        & (F.min("breadth") < F.max("breadth"))
        & (
            predictor_cov * predictor_cov
            <= COLLINEARITY_THRESHOLD * tone_var * breadth_var
        )
    )
    determinant = F.when(
        is_identifiable, tone_var * breadth_var - predictor_cov * predictor_cov
    )
    tone_effect = (
        reach_tone_cov * breadth_var - reach_breadth_cov * predictor_cov
    ) / determinant
    breadth_effect = (
        reach_breadth_cov * tone_var - reach_tone_cov * predictor_cov
    ) / determinant
    intercept = (
        F.avg("reach") - tone_effect * F.avg("tone") - breadth_effect * F.avg("breadth")
    )
    return (
        _build_observations(open_tables(spark, source))
        .groupBy("entity_id")
        .agg(
            F.count("*").alias("observations"),
            intercept.alias("intercept"),
            tone_effect.alias("tone_effect"),
            breadth_effect.alias("breadth_effect"),
        )
        .filter(F.col("observations") >= min_tweets)
    )


def _build_observations(tables: Tables) -> DataFrame:
    links = get_entity_links(tables)
    entity_counts = links.groupBy("tweet_id").agg(
        F.count_distinct("entity_id").alias("breadth")
    )
    tweets = collapse_fetches(tables.tweets).join(entity_counts, "tweet_id")
    mentions = join_mentions(links, tables.sentiments, tweets)
    return count_mentions(
        mentions, "entity_id", "tweet_id", "breadth", "peak_engagement"
    ).select(
        "entity_id",
        net_sentiment().alias("tone"),
        "breadth",
        log_scale(F.col("peak_engagement")).alias("reach"),
    )

"""Infer people's teams from their co-mentions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.functions.tags import TEAM, derive_team_name
from terracetalk.operators.joins import skew_aware_join
from terracetalk.operators.mentions import sums
from terracetalk.sources.tables import Source, open_tables
from terracetalk.storage.scratch import materialize

# Votes are divided by the team's total votes raised to this power, to offset the bias towards big
# clubs, which are mentioned everywhere.
POPULARITY_DISCOUNT = 0.25


def infer_player_team(
    spark: SparkSession, source: Source, hold_out_one_in: int = 5
) -> DataFrame:
    """Return a ``predicted_team`` for each person who has no team tag or is in the holdout set.

    People whose id is a multiple of ``hold_out_one_in`` are held out to measure accuracy: their
    ``tag_team`` is returned but not used for prediction. Each tweet votes for the most common team
    among its labelled entities, weighted by that team's share of them.
    """
    tables = open_tables(spark, source)
    is_unlabelled = F.col("tag_team").isNull() | (
        F.col("entity_id") % hold_out_one_in == 0
    )
    is_target = ~F.col("entity_type").eqNullSafe(TEAM) & is_unlabelled
    entities = tables.entities.withColumn("tag_team", derive_team_name())
    targets = entities.filter(is_target).select("entity_id", "tag_team")
    labelled = entities.filter(~is_target).select(
        "entity_id", F.col("tag_team").alias("team")
    )

    appearances = materialize(
        tables.links.select("tweet_id", "entity_id").dropna().distinct()
    )
    votes = materialize(
        _compute_tweet_votes(appearances.join(labelled.dropna(), "entity_id"))
    )
    popularity = votes.groupBy("team").agg(F.sum("vote").alias("popularity"))
    target_appearances = appearances.join(targets, "entity_id", "left_semi")
    vote_totals = (
        target_appearances.join(votes, "tweet_id")
        .groupBy("entity_id", "team")
        .agg(*sums(["vote"]))
    )
    score = F.col("vote") / F.pow("popularity", F.lit(POPULARITY_DISCOUNT))
    predictions = (
        skew_aware_join(vote_totals, popularity, "team")
        .groupBy("entity_id")
        .agg(F.max_by("team", F.struct(score, "team")).alias("predicted_team"))
    )
    return (
        targets.join(
            target_appearances.groupBy("entity_id").count(), "entity_id", "left"
        )
        .select("entity_id", "tag_team", F.zeroifnull("count").alias("tweet_count"))
        .join(predictions, "entity_id", "left")
    )


def _compute_tweet_votes(labelled_appearances: DataFrame) -> DataFrame:
    """Return one team vote per tweet, as a decimal so that sums do not depend on row order."""
    top_team = F.max_by("team", F.struct("count", F.xxhash64("tweet_id", "team")))
    top_team_share = F.max("count") / F.sum("count")
    return (
        labelled_appearances.groupBy("tweet_id", "team")
        .count()
        .groupBy("tweet_id")
        .agg(
            top_team.alias("team"), top_team_share.cast("decimal(13, 12)").alias("vote")
        )
    )

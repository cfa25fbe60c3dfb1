"""Squad mention metrics based on point-in-time lineups instead of the current lineup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.functions.calendar import next_cutoff
from terracetalk.functions.scores import total_engagement
from terracetalk.functions.tags import is_team_row
from terracetalk.functions.text import name_key
from terracetalk.jobs.transfers import PLAYER, player_spells, spell_covers
from terracetalk.operators.entities import get_league_members
from terracetalk.operators.mentions import get_dated_mentions, aggregate_per_tweet, sums
from terracetalk.sources.tables import Source, Tables, open_tables
from terracetalk.storage.scratch import store

_SQUAD_DAY = ("league", "team_key", "window_end_utc")


def squad_mentions_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate player mentions by reporting day and the player's team at the time of the tweet.

    ``moved_mentions`` counts those that the current lineup would attribute to another team.
    Mentions from before a player's first lineup entry are excluded.
    """
    tables = open_tables(spark, source)
    spells = store(_entity_spells(tables))
    filtered_tables = tables.about(spells.select("entity_id").distinct())
    attributed_mentions = (
        get_dated_mentions(filtered_tables, posted_at=F.col("tweet_date"))
        .join(spells, "entity_id")
        .filter(spell_covers(F.col("posted_at")))
        .withColumn("window_end_utc", next_cutoff("posted_at"))
    )
    moved_mentions = F.when(
        F.col("team_key") != F.col("last_team"), F.col("total_mentions")
    ).otherwise(0)
    return (
        aggregate_per_tweet(attributed_mentions, *_SQUAD_DAY, "player_key", "last_team")
        .groupBy(*_SQUAD_DAY)
        .agg(
            F.count_distinct("player_key").alias("player_count"),
            *sums(["total_mentions", "positive_mentions", "negative_mentions"]),
            F.sum(moved_mentions).alias("moved_mentions"),
            F.count_distinct("tweet_id").alias("tweet_count"),
            F.sum(total_engagement()).alias("total_engagement"),
        )
    )


def _entity_spells(tables: Tables) -> DataFrame:
    """Join non-team entities to their team history by league and name, and add ``last_team``."""
    spells = store(player_spells(tables.lineup_files))
    current_teams = spells.filter(F.col("valid_to").isNull()).select(
        *PLAYER, "team_key"
    )
    people = get_league_members(tables.entities).filter(~is_team_row())
    return (
        people.select(
            "league", "entity_id", name_key("entity_name").alias("player_key")
        )
        .join(current_teams.withColumnRenamed("team_key", "last_team"), PLAYER)
        .join(spells.select(*PLAYER, "team_key", "valid_from", "valid_to"), PLAYER)
    )

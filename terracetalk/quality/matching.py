"""Audits of text-based matching: entity names to lineups, and tags to leagues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.functions.tags import TEAM, is_team_row, string_tags
from terracetalk.functions.text import name_key
from terracetalk.leagues import LEAGUES
from terracetalk.operators.entities import (
    filter_by_leagues,
    get_league_members,
    get_named_entities,
)
from terracetalk.operators.joins import skew_aware_join
from terracetalk.operators.lineups import clean_lineup, get_current_teams
from terracetalk.operators.mentions import (
    count_mentions,
    get_dated_mentions,
    with_mention_share,
)
from terracetalk.operators.near_matches import find_near_matches
from terracetalk.plans.reports import build_league_roster
from terracetalk.sources.tables import Source, open_tables
from terracetalk.storage.scratch import materialize
from terracetalk.windows import TimeWindow


def lineup_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each league's tagged people with its lineup.

    The status is ``same_team``, ``moved``, ``not_in_lineup`` or, for a lineup player whose name
    matches no entity, ``no_entity``.
    """
    tables = open_tables(spark, source)
    join_keys = ["league", "name_key"]
    people = (
        get_league_members(tables.entities)
        .filter(~is_team_row())
        .withColumn("name_key", name_key("entity_name"))
        .select(*join_keys, "entity_id", F.col("team_name").alias("tag_team"))
    )
    lineup = get_current_teams(clean_lineup(tables.lineups)).withColumnRenamed(
        "player_key", "name_key"
    )
    status = (
        F.when(F.col("entity_id").isNull(), "no_entity")
        .when(F.col("lineup_team").isNull(), "not_in_lineup")
        .when(name_key("tag_team") == name_key("lineup_team"), "same_team")
        .otherwise("moved")
    )
    # Emulate a full outer join, the only join type whose skewed keys Spark cannot split.
    tagged = skew_aware_join(people, lineup, join_keys, "left")
    lineup_only = lineup.join(
        people.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return tagged.unionByName(lineup_only, allowMissingColumns=True).withColumn(
        "status", status
    )


def lineup_filter_losses(
    spark: SparkSession, source: Source, window: TimeWindow
) -> DataFrame:
    """Return the mentioned entities that the lineup filter excludes from each league's report.

    ``league_share`` is each entity's share of the league's total mentions, which helps prioritise
    gaps in the lineup.
    """
    tables = open_tables(spark, source)
    join_keys = ["league", "entity_id"]
    mentions = get_dated_mentions(
        tables.about(filter_by_leagues(tables.entities)), window
    )
    members = get_league_members(tables.entities)
    mentioned = members.join(count_mentions(mentions, "entity_id"), "entity_id")
    mentioned = materialize(mentioned.select(*members.columns, "total_mentions"))
    excluded = mentioned.join(
        build_league_roster(tables).select(*join_keys), join_keys, "left_anti"
    )
    return with_mention_share(excluded, mentioned, ["league"], "league_share")


def lineup_fuzzy_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest the closest entity name within edit distance 2 for each unmatched lineup player."""
    tables = open_tables(spark, source)
    entity_names = materialize(
        get_named_entities(tables.entities)
        .groupBy("name_key")
        .agg(F.min("entity_id").alias("id"))
    )
    players = (
        clean_lineup(tables.lineups)
        .filter(F.col("player_key") != "")
        .select("player_key")
    )
    unmatched = materialize(
        players.distinct().join(
            entity_names, F.col("player_key") == F.col("name_key"), "left_anti"
        )
    )
    best_matches = (
        find_near_matches(unmatched, "player_key", entity_names, "name_key")
        .groupBy("player_key")
        .agg(
            F.min_by("id", F.struct("distance", "id")).alias("entity_id"),
            F.min("distance").alias("distance"),
        )
        .join(tables.entities, "entity_id")
    )
    suggestions = unmatched.join(best_matches, "player_key", "left")
    return suggestions.select("player_key", "entity_id", "entity_name", "distance")


def league_tag_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List tags containing a league title, ignoring case, and whether its filter matches them."""
    tag = F.col("tag_text")
    league_matches = (
        F.when(
            F.lower(tag).contains(league.title.lower()),
            F.struct(
                F.lit(name).alias("league"), tag.contains(league.title).alias("selects")
            ),
        )
        for name, league in LEAGUES.items()
    )
    return (
        open_tables(spark, source)
        .entities.withColumn("tag_text", F.explode(string_tags("tags")))
        .select("*", F.inline(F.array_compact(F.array(*league_matches))))
        .groupBy("league", "tag_text", "selects")
        .agg(
            F.count("*").alias("entity_count"),
            F.count_if("ingestion_active").alias("active_count"),
            F.count_if(F.col("entity_type") == TEAM).alias("team_count"),
        )
    )

"""Filters that select the entities for a report."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terracetalk.functions.tags import derive_team_name, tags_match
from terracetalk.functions.text import name_key
from terracetalk.leagues import LEAGUES, League


def with_team_name(entities: DataFrame) -> DataFrame:
    """Add a ``team_name`` column derived from each entity's type and tags."""
    return entities.withColumn("team_name", derive_team_name())


def get_active_entities(entities: DataFrame) -> DataFrame:
    """Return entities that have ingestion enabled, with their ``team_name``."""
    return with_team_name(entities.filter(F.col("ingestion_active")))


def filter_by_tags(entities: DataFrame, patterns: Iterable[str]) -> DataFrame:
    """Return active entities whose tags match a LIKE pattern. Even teams need a matching tag."""
    return get_active_entities(entities.filter(tags_match(patterns)))


def filter_by_leagues(
    entities: DataFrame, leagues: Iterable[League] = LEAGUES.values()
) -> DataFrame:
    """Return one row per active entity that belongs to any of ``leagues``."""
    return filter_by_tags(
        entities, [p for league in leagues for p in league.tag_patterns]
    )


def get_league_members(
    entities: DataFrame, leagues: Iterable[League] = LEAGUES.values()
) -> DataFrame:
    """Return one row per league and active member. An entity can belong to several leagues."""
    leagues = list(leagues)
    league_names = F.array(
        *(F.when(tags_match(league.tag_patterns), league.name) for league in leagues)
    )
    return filter_by_leagues(entities, leagues).select(
        F.explode(F.array_compact(league_names)).alias("league"),
        "entity_id",
        "entity_name",
        "entity_type",
        "team_name",
    )


def get_named_entities(entities: DataFrame) -> DataFrame:
    """Return entities with a non-blank name, adding their ``name_key``."""
    return entities.withColumn("name_key", name_key("entity_name")).filter(
        F.col("name_key") != ""
    )


def get_club_members(entities: DataFrame) -> DataFrame:
    """Return active entities with a non-null ``team_name``, i.e. clubs and their members."""
    return get_active_entities(entities).filter(F.col("team_name").isNotNull())

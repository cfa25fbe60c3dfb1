"""Reconciliation against lineups, which can only be joined by name.

A *lineup* is a table of ``league``, ``team_name``, ``player_name``, a join key for each of the two
names, and a ``line_no`` that orders its rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terracetalk.functions.tags import is_team_row
from terracetalk.functions.text import is_present, name_key
from terracetalk.leagues import get_league
from terracetalk.operators.joins import skew_aware_join


def clean_lineup(raw_lineup: DataFrame) -> DataFrame:
    """Drop rows with a missing team or player name, and add the join keys."""
    valid_lineup = raw_lineup.filter(
        is_present(F.col("team_name")) & is_present(F.col("player_name"))
    )
    return valid_lineup.select(
        "line_no",
        "league",
        "team_name",
        "player_name",
        name_key("team_name").alias("team_key"),
        name_key("player_name").alias("player_key"),
    )


def get_current_teams(lineup: DataFrame) -> DataFrame:
    """Return the last listed team, as ``lineup_team``, for each league and ``player_key``."""
    last_team = F.max_by("team_name", "line_no").alias("lineup_team")
    return lineup.groupBy("league", "player_key").agg(last_team)


def get_listed_teams(lineup: DataFrame) -> DataFrame:
    """Return one row per league and ``team_key``, even if all its players have transferred."""
    return lineup.select("league", "team_key").distinct()


def match_lineup(df: DataFrame, lineup: DataFrame) -> DataFrame:
    """Keep rows that match their ``league``'s lineup, recording the match type in ``matched_by``.

    A row whose name matches a listed player is assigned that player's current team, even if the
    row is itself a team. Any other row is kept if its team is listed and either it is a team row
    or ``df`` has no ``entity_type`` column. The joins never duplicate rows.
    """
    keyed = df.withColumns(
        {"player_key": name_key("entity_name"), "team_key": name_key("team_name")}
    )
    teams = get_listed_teams(lineup).withColumn("team_listed", F.lit(True))
    joined = skew_aware_join(
        keyed, get_current_teams(lineup), ["league", "player_key"], "left"
    )
    joined = skew_aware_join(joined, teams, ["league", "team_key"], "left")

    is_team_match = F.col("team_listed")
    if "entity_type" in df.columns:
        is_team_match &= is_team_row()
    matched_by = F.when(F.col("lineup_team").isNotNull(), "player").when(
        is_team_match, "team"
    )
    return (
        joined.withColumn("team_name", F.coalesce("lineup_team", "team_name"))
        .select(*df.columns, matched_by.alias("matched_by"))
        .filter(F.col("matched_by").isNotNull())
    )


def reconcile(df: DataFrame, lineup: DataFrame, league: str) -> DataFrame:
    """Apply :func:`match_lineup` for a single league, preserving the input columns.

    Raises ``ValueError`` for an unknown league. If ``df`` lacks an ``entity_name`` or ``team_name``
    column, it cannot be matched and is returned unchanged.
    """
    league_name = get_league(league).name
    if not {"entity_name", "team_name"} <= set(df.columns):
        return df
    with_league = df.withColumnRenamed("league", "_own_league").withColumn(
        "league", F.lit(league_name)
    )
    matched = match_lineup(with_league, lineup.filter(F.col("league") == league_name))
    return matched.drop("league", "matched_by").withColumnRenamed(
        "_own_league", "league"
    )

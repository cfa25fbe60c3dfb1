"""Queries on lineups and their source files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.operators.lineups import clean_lineup
from terracetalk.sources.lineup_files import explode_listings, parse_lineup_files
from terracetalk.sources.tables import Source, open_tables


def lineup_file_check(spark: SparkSession, source: Source) -> DataFrame:
    """Return each lineup file's validation status and, for valid files, its record count."""
    files = parse_lineup_files(open_tables(spark, source).lineup_files)
    return files.select("file_id", "league", "status", "record_count")


def load_lineup_files(spark: SparkSession, source: Source) -> DataFrame:
    """Load the teams and players from all valid lineup files into one DataFrame."""
    return explode_listings(parse_lineup_files(open_tables(spark, source).lineup_files))


def clean_lineups(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lineup rows that have both a team and a player, with their join keys."""
    return clean_lineup(open_tables(spark, source).lineups)


def player_team_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Return each listed player's current team and distinct team count per league."""
    latest_aggs = [
        F.max_by("team_name", "line_no").alias("team_name"),
        F.max("line_no").alias("line_no"),
    ]
    return (
        clean_lineups(spark, source)
        .groupBy("league", "player_key", "team_key")
        .agg(*latest_aggs, F.count("*").alias("listings"))
        .groupBy("league", "player_key")
        .agg(
            *latest_aggs,
            F.sum("listings").alias("listings"),
            F.count("*").alias("team_count")
        )
    )


def lineup_key_sets(spark: SparkSession, source: Source) -> DataFrame:
    """Return the team and player keys used to filter each league's reports."""
    keys = clean_lineups(spark, source).select(
        "league", F.col("team_key").alias("team"), F.col("player_key").alias("player")
    )
    return (
        keys.unpivot("league", ["team", "player"], "kind", "name_key")
        .groupBy("league", "kind", "name_key")
        .agg(F.count("*").alias("listings"))
    )

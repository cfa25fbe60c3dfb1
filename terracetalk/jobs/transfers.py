"""History of each player's spells at teams (SCD Type 2), for point-in-time lineups in reports."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.operators.ordering import with_running_aggregates
from terracetalk.schemas import LINEUP_FILES
from terracetalk.sources.lineup_files import explode_listings, parse_lineup_files
from terracetalk.sources.tables import Source, open_tables
from terracetalk.storage.scratch import new_scratch_path, store
from terracetalk.storage.versioned import VersionedTable
from terracetalk.windows import as_utc

SPELL_COLUMNS = """
    league string, player_key string, spell_no long, team_key string, team_name string,
    previous_team_key string, valid_from timestamp, valid_to timestamp, file_id long
"""
PLAYER = ["league", "player_key"]


def spell_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned table of spells, partitioned by league."""
    return VersionedTable(spark, path, SPELL_COLUMNS, F.col("league"))


def player_transfer_history(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Compute :func:`player_spells` from all lineup files, then write and return the result."""
    tables = open_tables(spark, source)
    tables.verify([LINEUP_FILES], stamped=True)
    history = spell_table(
        spark, output_dir or new_scratch_path(spark, "transfer-history")
    )
    history.replace(player_spells(tables.lineup_files), history.partitions)
    return history.read()


def player_spells(lineup_files: DataFrame) -> DataFrame:
    """Return a row per continuous period a player is listed for one team. The last is open-ended.

    At any time, the effective listing is the player's last row in the newest file received so far.
    A late-arriving older file therefore has no effect, and a player missing from newer files keeps
    the same team.
    """
    listing = F.struct("file_id", "row_no", "team_key", "team_name")
    received_listings = store(
        explode_listings(parse_lineup_files(lineup_files), "received_at")
        .groupBy(*PLAYER, F.col("received_at").alias("valid_from"))
        .agg(F.max(listing).alias("listing"))
    )
    current = F.col("listing")
    previous = F.col("former")
    team_changes = store(
        with_running_aggregates(
            received_listings, PLAYER, "valid_from", "max", former=current
        )
        .filter(
            previous.isNull()
            | ((current > previous) & (current.team_key != previous.team_key))
        )
        .select(
            *PLAYER,
            "valid_from",
            "listing.*",
            previous.team_key.alias("previous_team_key")
        )
    )
    spells = with_running_aggregates(
        team_changes, PLAYER, "valid_from", "sum", spell_no=F.lit(1)
    )
    spells = spells.withColumn("spell_no", F.col("spell_no") + 1)
    return with_running_aggregates(
        spells,
        PLAYER,
        "valid_from",
        "min",
        latest_first=True,
        valid_to=F.col("valid_from"),
    )


def spell_covers(timestamp: Column) -> Column:
    """Return whether ``timestamp`` falls within a row's ``[valid_from, valid_to)`` interval."""
    is_before_end = F.col("valid_to").isNull() | (timestamp < F.col("valid_to"))
    return (F.col("valid_from") <= timestamp) & is_before_end


def lineup_as_of(spells: DataFrame, timestamp: datetime) -> DataFrame:
    """Return each league's lineup as of ``timestamp``, as input for ``build_league_roster``."""
    return spells.filter(spell_covers(F.lit(as_utc(timestamp)))).select(
        "league",
        "team_name",
        "team_key",
        "player_key",
        F.col("file_id").alias("line_no"),
    )

"""Maintain a history of 24-hour reports, restating recent days to include late-arriving data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.functions.calendar import utc_date
from terracetalk.jobs.rosters import LineupPaths, Rosters, report_tables
from terracetalk.leagues import BUNDESLIGA, get_league
from terracetalk.plans.reports import ReportSpec, build_reports
from terracetalk.sources.tables import Source, open_tables
from terracetalk.storage.scratch import new_scratch_path, materialize
from terracetalk.storage.versioned import VersionedTable
from terracetalk.windows import (
    DAY,
    as_utc,
    daily_cutoff,
    to_micros,
    trailing_24h_window,
)

RESTATED_DAYS = 2

HISTORY_COLUMNS = """
    window_end_utc timestamp, entity_id long, team_name string, total_mentions long,
    total_engagement long, interest_rate double, hype_score double,
    first_run_utc timestamp, revisions long
"""
_KEYS = ("window_end_utc", "entity_id")
_TRACKED_COLUMNS = ("total_mentions", "total_engagement")
_VALUE_COLUMNS = ("team_name", *_TRACKED_COLUMNS, "interest_rate", "hype_score")


def history_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a league's history table, partitioned by window end date."""
    return VersionedTable(spark, path, HISTORY_COLUMNS, utc_date("window_end_utc"))


def report_history_upsert(
    spark: SparkSession,
    source: Source,
    run_times: Sequence[datetime],
    league: str = BUNDESLIGA.name,
    output_dir: str | None = None,
    lineup_paths: LineupPaths = None,
) -> DataFrame:
    """Upsert daily runs into a league's history in chronological order and return the history.

    Each run reads the rows that arrived before its run time. It adds its own day and restates the
    previous :data:`RESTATED_DAYS` days; older days are unchanged. ``revisions`` counts the runs
    that changed a row's mentions or engagement. Runs already covered by the table's watermark are
    skipped. The lineup comes from the ``lineups`` table or the league's CSV in ``lineup_paths``.
    """
    league_config = get_league(league)
    tables = open_tables(spark, source)
    tables.verify(report_tables(lineup_paths), stamped=True)
    history = history_table(
        spark, output_dir or new_scratch_path(spark, "report-history")
    )
    roster = materialize(
        Rosters(tables, [league_config], lineup_paths).of([league_config])
    )
    for run_time in sorted(map(as_utc, run_times)):
        if history.has_reached(to_micros(run_time)):
            continue
        window_ends = [
            daily_cutoff(run_time) - offset * DAY for offset in range(RESTATED_DAYS + 1)
        ]
        specs = [
            ReportSpec(league, league_config, trailing_24h_window(end))
            for end in window_ends
        ]
        reports = build_reports(tables.as_known_at(run_time), specs, roster)
        days = [end.date() for end in window_ends]
        history.replace(
            _restate(history.read(days), reports, run_time), days, to_micros(run_time)
        )
    return history.read()


def _restate(
    existing_df: DataFrame, reports: DataFrame, run_time: datetime
) -> DataFrame:
    updates_df = reports.select(*_KEYS, F.struct(*_VALUE_COLUMNS).alias("new"))
    is_revised = F.greatest(
        *(F.col(f"new.{name}") != F.col(name) for name in _TRACKED_COLUMNS)
    )
    return (
        existing_df.join(updates_df, list(_KEYS), "full")
        .withColumn("latest", F.coalesce("new", F.struct(*_VALUE_COLUMNS)))
        .select(
            *_KEYS,
            "latest.*",
            F.coalesce("first_run_utc", F.lit(run_time)).alias("first_run_utc"),
            (F.zeroifnull("revisions") + F.when(is_revised, 1).otherwise(0)).alias(
                "revisions"
            ),
        )
    )

"""Backfill the daily reports over a date range."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.functions.calendar import utc_date, utc_hour
from terracetalk.jobs.rosters import LineupPaths, Rosters, report_tables
from terracetalk.leagues import LEAGUES
from terracetalk.operators.window_totals import SliceTotals
from terracetalk.plans.reports import ReportSpec, assemble_reports, build_daily_specs
from terracetalk.schemas import NAMED_REPORT_SCHEMA, WINDOW_BOUNDS
from terracetalk.sources.lineup_files import LineupFileError
from terracetalk.sources.tables import Source, open_tables
from terracetalk.storage.scratch import (
    new_scratch_path,
    materialize,
    store,
    working_tables,
)
from terracetalk.storage.versioned import VersionedTable
from terracetalk.windows import CUTOFF_HOUR, DAY

HEADLINE_COLUMNS = (
    "report",
    *WINDOW_BOUNDS,
    "entity_id",
    "team_name",
    "total_mentions",
    "tweet_count",
    "total_engagement",
    "sentiment_score",
    "interest_rate",
    "hype_score",
)


def backfill_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the backfill table, with all report columns, partitioned by cutoff and report."""
    day = utc_date("window_end_utc").cast("string")
    hour = utc_hour("window_end_utc")
    partition_key = F.format_string("%sT%02d_%s", day, hour, "report")
    return VersionedTable(spark, path, NAMED_REPORT_SCHEMA, partition_key)


def partition_of(spec: ReportSpec) -> str:
    """Return the name of a report's partition in :func:`backfill_table`."""
    return f"{spec.window.end:%Y-%m-%dT%H}_{spec.name}"


def stored_specs(table: VersionedTable) -> list[ReportSpec]:
    """Return the specs of the reports stored in a :func:`backfill_table`."""
    partitions = set(table.partitions)
    cutoffs = sorted(
        {datetime.fromisoformat(name.partition("_")[0]) for name in partitions}
    )
    specs = (
        spec for cutoff in cutoffs for spec in build_daily_specs(cutoff, cutoff.hour)
    )
    return [spec for spec in specs if partition_of(spec) in partitions]


def report_backfill(
    spark: SparkSession,
    source: Source,
    first_day: date,
    last_day: date,
    cutoff_hour: int = CUTOFF_HOUR,
    output_dir: str | None = None,
    cutoffs_per_pass: int = 16,
    lineup_paths: LineupPaths = None,
) -> DataFrame:
    """Backfill the reports for each day's cutoff, and return their headline metrics.

    Mentions are aggregated once, then reports are built and committed in batches of
    ``cutoffs_per_pass`` cutoffs. Cutoffs already in ``output_dir`` are skipped, so a resumed run
    only aggregates mentions for the remaining cutoffs.
    If a file in ``lineup_paths`` is missing or rejected, the other leagues' reports are stored and
    then ``LineupFileError`` is raised.
    """
    if first_day > last_day:
        raise ValueError(f"the first day, {first_day}, lies after the last, {last_day}")
    tables = open_tables(spark, source)
    tables.verify(report_tables(lineup_paths))
    target_table = backfill_table(
        spark, output_dir or new_scratch_path(spark, "backfill")
    )

    rosters = Rosters(tables, LEAGUES.values(), lineup_paths)
    leagues = [league for league in LEAGUES.values() if league not in rosters.faults]
    first_cutoff = datetime.combine(first_day, time(cutoff_hour), UTC)
    day_offsets = range((last_day - first_day).days + 1)
    daily_specs = [
        build_daily_specs(first_cutoff + offset * DAY, cutoff_hour, leagues)
        for offset in day_offsets
    ]
    existing_partitions = set(target_table.partitions)
    pending = [
        specs
        for specs in daily_specs
        if not existing_partitions.issuperset(map(partition_of, specs))
    ]
    if pending:
        roster = materialize(rosters.of(leagues))
        with working_tables(spark):
            filtered_tables = tables.about(store(roster.select("entity_id").distinct()))
            slice_totals = SliceTotals(
                filtered_tables, (spec.window for specs in pending for spec in specs)
            )
            for start in range(0, len(pending), cutoffs_per_pass):
                batch = [
                    s
                    for specs in pending[start : start + cutoffs_per_pass]
                    for s in specs
                ]
                totals = slice_totals.of(spec.window for spec in batch)
                target_table.replace(
                    assemble_reports(totals, roster, batch), map(partition_of, batch)
                )
    if rosters.faults:
        raise LineupFileError("; ".join(map(str, rosters.faults.values())))

    requested_partitions = (
        partition_of(spec) for specs in daily_specs for spec in specs
    )
    return target_table.read(requested_partitions).select(*HEADLINE_COLUMNS)

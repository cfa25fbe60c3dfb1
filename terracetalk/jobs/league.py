"""Build a single league report, validated against the submitted lineup files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.jobs.rosters import LineupPaths, Rosters, report_tables
from terracetalk.leagues import get_league
from terracetalk.operators.activity import ObservedActivity
from terracetalk.plans.reports import (
    ReportSpec,
    build_reports,
    build_league_roster,
    report_order,
)
from terracetalk.schemas import LINEUP_FILES, REPORT_COLUMNS
from terracetalk.sources.lineup_files import (
    OK,
    combine_lineup_files,
    parse_lineup_files,
)
from terracetalk.sources.tables import Source, open_tables
from terracetalk.storage.files import Folder
from terracetalk.storage.publishing import is_published
from terracetalk.storage.report_files import format_run_id, write_report_csv
from terracetalk.storage.scratch import new_scratch_path, materialize
from terracetalk.windows import WINDOW_KINDS, TimeWindow

log = logging.getLogger(__name__)


def league_report(
    spark: SparkSession,
    source: Source,
    league: str,
    window: TimeWindow,
    output_dir: str | None = None,
    lineup_paths: LineupPaths = None,
) -> DataFrame:
    """Write one league's report for ``window`` as CSV and return its rows.

    The report name combines the league, the window kind (or the start of a custom window) and the
    window end. The lineup comes from the league's file in ``lineup_paths`` or, if no paths are
    given, from its valid ``lineup_files`` concatenated in submission order; rejected files are
    logged and skipped. Raises ``ValueError`` for an unknown league.
    """
    spec = ReportSpec(f"{league}_{_window_name(window)}", get_league(league), window)
    folder = Folder(spark, output_dir or new_scratch_path(spark, "league-report"))
    name = f"{spec.name}_{format_run_id(window.end)}"
    if is_published(folder, name):
        raise FileExistsError(f"{folder / name} already exists")
    tables = open_tables(spark, source)
    tables.verify(report_tables(lineup_paths, LINEUP_FILES))
    if lineup_paths:
        roster = Rosters(tables, [spec.league], lineup_paths).of([spec.league])
    else:
        roster = build_league_roster(
            tables, [spec.league], _parse_submitted_lineup(tables.lineup_files, league)
        )
    sorted_df = build_reports(tables, [spec], roster).orderBy(*report_order())
    report = materialize(sorted_df.select(*REPORT_COLUMNS))
    observed = ObservedActivity(report, spec.name, report_order("team_name"))
    write_report_csv(observed.rows, folder, name, observed.summary)
    return report


def _window_name(window: TimeWindow) -> str:
    kinds = (
        kind
        for kind, build_window in WINDOW_KINDS.items()
        if build_window(window.end) == window
    )
    return next(kinds, f"from_{format_run_id(window.start)}")


def _parse_submitted_lineup(files_df: DataFrame, league: str) -> DataFrame:
    parsed_df = materialize(
        parse_lineup_files(files_df.filter(F.col("league") == league)).drop("content")
    )
    if rejected_counts := dict(
        parsed_df.filter(F.col("status") != OK).groupBy("status").count().collect()
    ):
        log.warning("lineup files of %s were rejected: %s", league, rejected_counts)
    return combine_lineup_files(parsed_df)

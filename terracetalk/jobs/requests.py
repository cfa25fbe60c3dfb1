"""Run a batch of report requests with per-request failure isolation."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.jobs.isolation import run_with_failure_isolation
from terracetalk.jobs.rosters import LineupPaths, Rosters, report_tables
from terracetalk.leagues import LEAGUES
from terracetalk.operators.activity import FAILED, WARNING, report_status
from terracetalk.plans.reports import (
    ReportSpec,
    build_reports,
    get_distinct_leagues,
    report_order,
    build_spec_table,
)
from terracetalk.plans.requests import get_distinct_windows, with_windows
from terracetalk.schemas import REPORT_COLUMNS, REPORT_REQUESTS, WINDOW_BOUNDS
from terracetalk.sources.literals import create_literal_df
from terracetalk.sources.tables import Source, Tables, open_tables
from terracetalk.storage.files import Folder
from terracetalk.storage.publishing import PendingOutput, is_published, publish
from terracetalk.storage.report_files import CSV_DIALECT
from terracetalk.storage.scratch import new_scratch_path, materialize

SIZE_COLUMNS = ("row_count", "team_count", "total_mentions")
REPORTS, STATUS = "reports", "status"


def requested_run_status(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    lineup_paths: LineupPaths = None,
) -> DataFrame:
    """Write a report for every valid request and return each request's outcome.

    Reports are written to ``reports/request_id={id}`` as CSV, and outcomes, including errors, to
    ``status`` as JSON Lines. The failure reason is ``unknown_league``, ``bad_cutoff_hour`` or, if
    report generation failed, ``report_error``. Duplicate requests are computed once. Lineups come
    from the ``lineups`` table, or from one CSV file per league in ``lineup_paths``.

    A batch is complete once ``status`` has its commit marker, which also lists the
    ``report_parts``. Rerunning recomputes an interrupted batch and raises for a completed one.
    """
    tables = open_tables(spark, source)
    tables.verify([REPORT_REQUESTS])
    folder = Folder(spark, output_dir or new_scratch_path(spark, "requested-reports"))
    pending_output = _open_reports_draft(folder)

    requests = _validate(tables.requests)
    specs = _distinct_specs(requests)
    requests = requests.join(
        build_spec_table(spark, specs), ["league", *WINDOW_BOUNDS], "left"
    )
    results = _run_reports(tables, requests, specs, pending_output, lineup_paths)
    outcomes = materialize(_build_request_outcomes(requests, results))

    # Spark writes no file for an empty partition, so write an empty report's header as a data row.
    header = (F.lit(name).alias(name) for name in REPORT_COLUMNS)
    headers_df = outcomes.filter(F.col("status") == WARNING).select(
        "request_id", *header
    )
    _write_by_request(headers_df, pending_output, header="false")
    writer = outcomes.write.format("json").options(ignoreNullFields=False)
    publish(writer, folder, STATUS, lambda: {"report_parts": pending_output.parts()})
    return outcomes.drop("error")


def _open_reports_draft(folder: Folder) -> PendingOutput:
    """Open the output of a new or interrupted batch; reject completed batches or unrelated files."""
    if is_published(folder, STATUS):
        raise FileExistsError(f"{folder.path} already holds a batch of reports")
    for name, expected_prefix in ((REPORTS, "request_id="), (STATUS, "part-")):
        if not all(
            entry.startswith((expected_prefix, "_", "."))
            for entry in folder.names(name)
        ):
            raise FileExistsError(
                f"{folder / name} holds files that no batch has written"
            )
    return PendingOutput(folder, REPORTS)


def _validate(requests: DataFrame) -> DataFrame:
    """Add each request's window and, if it is invalid, a ``reason`` code and ``fault`` message."""
    is_unknown_league = ~F.coalesce(F.col("league").isin(*LEAGUES), F.lit(False))
    is_invalid_hour = F.col("window_end_utc").isNull()
    reason = F.when(is_unknown_league, "unknown_league").when(
        is_invalid_hour, "bad_cutoff_hour"
    )
    error_message = F.when(
        is_unknown_league, F.format_string("no league is named %s", "league")
    ).when(is_invalid_hour, F.format_string("a day has no hour %s", "cutoff_hour"))
    return with_windows(requests).withColumns(
        {"reason": reason, "fault": error_message}
    )


def _distinct_specs(requests: DataFrame) -> list[ReportSpec]:
    return [
        ReportSpec(f"{name} from {window.start} to {window.end}", league, window)
        for name, league in LEAGUES.items()
        for window in get_distinct_windows(requests.filter(F.col("league") == name))
    ]


def _run_reports(
    tables: Tables,
    requests: DataFrame,
    specs: Sequence[ReportSpec],
    pending_output: PendingOutput,
    lineup_paths: LineupPaths,
) -> DataFrame:
    """Write the reports and return counts for non-empty reports and errors for failed ones."""
    results = []
    rosters = Rosters(tables, get_distinct_leagues(specs), lineup_paths)

    def run_batch(batch: Sequence[ReportSpec]) -> None:
        tables.verify(report_tables(lineup_paths))
        reports = materialize(
            build_reports(tables, batch, rosters.of(get_distinct_leagues(batch)))
        )
        requested_df = reports.join(requests.select("request_id", "report"), "report")
        _write_by_request(
            requested_df.orderBy("request_id", *report_order()), pending_output
        )
        aggregates = (
            F.count("*"),
            F.count_distinct("team_name"),
            F.sum("total_mentions"),
        )
        results.append(
            reports.groupBy("report").agg(*aggregates).toDF("report", *SIZE_COLUMNS)
        )

    failures = run_with_failure_isolation(specs, run_batch, rosters.faults)
    errors = [(spec.name, str(error)) for spec, error in failures.items()]
    results.append(
        create_literal_df(
            tables.spark, errors, "report string, error string"
        ).withColumns(dict.fromkeys(SIZE_COLUMNS, F.lit(0).cast("long")))
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), results
    )


def _write_by_request(
    df: DataFrame, pending_output: PendingOutput, **options: str
) -> None:
    writer = df.select("request_id", *REPORT_COLUMNS).write.partitionBy("request_id")
    pending_output.add(writer.format("csv").options(**CSV_DIALECT | options))


def _build_request_outcomes(requests: DataFrame, results: DataFrame) -> DataFrame:
    reason = F.coalesce("reason", F.when(F.col("error").isNotNull(), "report_error"))
    return (
        requests.join(results, "report", "left")
        .fillna(0, list(SIZE_COLUMNS))
        .select(
            "request_id",
            F.when(reason.isNotNull(), FAILED)
            .otherwise(report_status())
            .alias("status"),
            reason.alias("reason"),
            *SIZE_COLUMNS,
            F.coalesce("fault", "error").alias("error"),
        )
    )

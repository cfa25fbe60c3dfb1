"""Daily job that writes a CSV report for each league and window, and records the run status."""

import logging
import traceback
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial, reduce
from time import perf_counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.concurrency import run_concurrently
from terracetalk.jobs.isolation import run_with_failure_isolation
from terracetalk.jobs.rosters import LineupPaths, Rosters, report_tables
from terracetalk.jobs.run_status import CONNECT, DailyRun, Outcome
from terracetalk.operators.activity import FAILED, OK, WARNING, ObservedActivity
from terracetalk.plans.reports import (
    ReportSpec,
    audit_reports,
    build_reports,
    build_daily_specs,
    get_distinct_leagues,
    report_order,
)
from terracetalk.schemas import REPORT_COLUMNS
from terracetalk.sources.tables import Source, Tables, open_tables
from terracetalk.storage.files import Folder
from terracetalk.storage.publishing import is_published
from terracetalk.storage.report_files import (
    read_report_archive,
    format_run_id,
    write_report_csv,
)
from terracetalk.storage.scratch import new_scratch_path, materialize
from terracetalk.windows import CUTOFF_HOUR

log = logging.getLogger(__name__)


def run_daily_reports(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    as_of: datetime | None = None,
    cutoff_hour: int = CUTOFF_HOUR,
    lineup_paths: LineupPaths = None,
) -> DailyRun:
    """Write the daily reports for run time ``as_of`` (default: now) to ``output_dir``.

    Lineups come from the ``lineups`` table, or from one CSV file per league in ``lineup_paths``.

    A failed report is recorded, with its traceback in ``{report}_{run_id}_error.txt``, and the
    others continue. An unreachable source aborts the run with ``SourceError``. In either case,
    ``run_status_{run_id}`` is written as JSON and Markdown. A report's duration is its write time
    plus an equal portion of the shared computation time.

    Reports are written concurrently, each in the Spark job group ``{report}_{run_id}``, and row
    counts are collected during the write.

    Reports are never overwritten. A retry writes the missing reports and reads back the existing
    ones, so the status and the returned rows match the published files.
    """
    as_of = as_of or datetime.now(UTC)
    specs = build_daily_specs(as_of, cutoff_hour)
    run = DailyRun(format_run_id(as_of), cutoff_hour)
    folder = Folder(spark, output_dir)
    try:
        tables = open_tables(spark, source)
        tables.verify(report_tables(lineup_paths))
        run.db_connected = True
        _ReportPublisher(run, folder).complete(tables, specs, lineup_paths)
    except Exception as error:
        for step in [spec.name for spec in specs] if run.db_connected else [CONNECT]:
            run.outcomes.setdefault(step, Outcome.failure(error))
        raise
    finally:
        run.write_status(folder)
    return run


def daily_report_run(
    spark: SparkSession,
    source: Source,
    as_of: datetime | None = None,
    cutoff_hour: int = CUTOFF_HOUR,
    output_dir: str | None = None,
    lineup_paths: LineupPaths = None,
) -> DataFrame:
    """Run the daily job and return the rows of its reports. Raises if any report failed."""
    output_dir = output_dir or new_scratch_path(spark, "daily-reports")
    run = run_daily_reports(spark, source, output_dir, as_of, cutoff_hour, lineup_paths)
    if run.status == FAILED:
        raise RuntimeError(f"the run in {output_dir} is incomplete: {run.to_json()}")
    return reduce(DataFrame.unionByName, run.reports.values())


class _ReportPublisher:
    """Publishes a run's reports to its output folder and records their outcomes."""

    def __init__(self, run: DailyRun, folder: Folder) -> None:
        self.run, self.folder = run, folder

    def complete(
        self, tables: Tables, specs: Sequence[ReportSpec], lineup_paths: LineupPaths
    ) -> None:
        published_specs = [
            spec for spec in specs if is_published(self.folder, self._name(spec.name))
        ]
        missing_specs = [spec for spec in specs if spec not in published_specs]
        rosters = Rosters(tables, get_distinct_leagues(missing_specs), lineup_paths)
        failures = run_with_failure_isolation(
            published_specs, partial(self._read_back, tables.spark)
        )
        failures |= run_with_failure_isolation(
            missing_specs, partial(self._make, tables, rosters), rosters.faults
        )
        for spec, error in failures.items():
            self._record_failure(spec.name, error)

    def _name(self, report: str) -> str:
        return f"{report}_{self.run.run_id}"

    def _read_back(self, spark: SparkSession, specs: Sequence[ReportSpec]) -> None:
        start_time = perf_counter()
        rows = read_report_archive(
            spark, [self.folder / self._name(spec.name) for spec in specs]
        )
        audits = audit_reports(
            rows.withColumn("tag_team", F.col("team_name")), specs
        ).collect()
        seconds = (perf_counter() - start_time) / len(specs)
        for audit in sorted(audits):
            self._record(audit.report, rows, audit.asDict(), seconds, kept=True)

    def _make(
        self, tables: Tables, rosters: Rosters, specs: Sequence[ReportSpec]
    ) -> None:
        start_time = perf_counter()
        reports = build_reports(tables, specs, rosters.of(get_distinct_leagues(specs)))
        rows = materialize(reports.orderBy("report", *report_order()))
        shared_seconds = (perf_counter() - start_time) / len(specs)
        write_tasks = {
            self._name(spec.name): partial(self._write, spec.name, rows)
            for spec in specs
        }
        for spec, future in zip(
            specs, run_concurrently(tables.spark, write_tasks).values(), strict=True
        ):
            try:
                summary, seconds = future.result()
            except Exception as error:
                self._record_failure(spec.name, error)
            else:
                self._record(
                    spec.name, rows, summary, shared_seconds + seconds, kept=False
                )

    def _write(self, report: str, rows: DataFrame) -> tuple[dict, float]:
        start_time = perf_counter()
        observation = ObservedActivity(
            rows.filter(F.col("report") == report), report, report_order()
        )
        summary = write_report_csv(
            observation.rows, self.folder, self._name(report), observation.summary
        )
        return summary, perf_counter() - start_time

    def _record(
        self, report: str, rows: DataFrame, audit: dict, seconds: float, kept: bool
    ) -> None:
        log.info("%s", audit["line"])
        report_rows = rows.filter(F.col("report") == report)
        self.run.reports[report] = report_rows.select("report", *REPORT_COLUMNS)
        self.run.outcomes[report] = Outcome(
            status=OK if audit["row_count"] else WARNING,
            rows=audit["row_count"],
            teams=audit["team_count"],
            zero_rows=audit["zero_rows"],
            seconds=round(seconds, 3),
            line=audit["line"],
            kept=kept,
        )

    def _record_failure(self, report: str, error: Exception) -> None:
        log.error("%s failed: %s", report, error)
        self.run.outcomes[report] = Outcome.failure(error)
        stack_trace = "".join(traceback.format_exception(error))
        self.folder.write_text(
            self.folder.free_name(f"{self._name(report)}_error", ".txt"), stack_trace
        )

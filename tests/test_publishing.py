"""Test concurrent report writes, observed metrics and commits via success markers."""

import json
from pathlib import Path
from threading import Barrier
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from terracetalk.concurrency import run_concurrently
from terracetalk.jobs import daily
from terracetalk.jobs.archive import load_report_archive
from terracetalk.jobs.league import league_report
from terracetalk.jobs.requests import requested_run_status
from terracetalk.operators import activity
from terracetalk.operators.activity import ObservedActivity
from terracetalk.sources.literals import create_literal_df
from terracetalk.storage.files import Folder
from terracetalk.storage.publishing import ABANDONED, SUCCESS_MARKER, read_or_compute
from terracetalk.storage.report_files import read_report_ledger
from tests.samples import RUN_TIME, TRAILING_WINDOW, golden_tables
from tests.support import (
    Stopped,
    assert_same_rows,
    get_file_mtimes,
    read_report,
    collect_rows,
    run_sql,
    stopping_before_file,
)

RUN_ID = "20240129_120000"


def test_interrupted_publish_stays_incomplete_until_rerun(
    spark, awkward_source, tmp_path
):
    output = tmp_path / "our reports"
    failed_report = f"bundesliga_cumulative_{RUN_ID}"
    original_rename = Folder.rename

    def rename_only_files(folder, name, new_name):
        assert Path(folder / name).is_file()
        original_rename(folder, name, new_name)

    def count_archived_rows():
        archive_df = load_report_archive(spark, str(output), str(tmp_path / "table"))
        return dict(collect_rows(archive_df.groupBy("report").count()))

    with mock.patch.object(Folder, "rename", rename_only_files):
        with stopping_before_file(f"{failed_report}/{SUCCESS_MARKER}"):
            run = daily.run_daily_reports(spark, awkward_source, str(output), RUN_TIME)
        assert (run.status, len(run.summary)) == ("FAILED", 3)
        assert read_report(
            output / failed_report
        ), "the parts were written before the stop"
        (unfinished,) = (
            read_report_ledger(spark, str(output)).filter("NOT finished").collect()
        )
        assert (unfinished.report, unfinished.row_count) == (
            "bundesliga_cumulative",
            None,
        )
        assert count_archived_rows().keys() == run.reports.keys()
        assert (
            daily.run_daily_reports(spark, awkward_source, str(output), RUN_TIME).status
            == "OK"
        )

    columns = ["report", "row_count", "team_count", "zero_rows"]
    expected_df = run_sql(awkward_source, "FROM {{report_audit}}").select(columns)
    assert_same_rows(
        read_report_ledger(spark, str(output)).select(columns), expected_df
    )
    assert count_archived_rows() == dict(collect_rows(expected_df.select(columns[:2])))
    parts = json.loads((output / failed_report / SUCCESS_MARKER).read_text())["parts"]
    assert parts == sorted(part.name for part in (output / failed_report).glob("*.csv"))
    assert len(list((output / ABANDONED).rglob("*.csv"))) == len(parts)


def test_interrupted_league_report_is_committed_exactly_once(
    spark, golden_source, tmp_path
):
    args = spark, golden_source, "bundesliga", TRAILING_WINDOW, str(tmp_path)
    with pytest.raises(Stopped), stopping_before_file(SUCCESS_MARKER):
        league_report(*args)
    league_report(*args)
    assert len(read_report(tmp_path / "bundesliga_trailing_24h_20240129_090000")) == 2
    with pytest.raises(FileExistsError):
        league_report(*args)


@pytest.fixture(scope="module")
def three_requests(make_source):
    """Return a source with requests for two reports of two rows each and one empty report."""
    requests = [
        (1, "bundesliga", None, "cumulative", RUN_TIME, 9),
        (2, "bundesliga", None, "trailing_24h", RUN_TIME, 9),
        (3, "champions_league", None, "trailing_24h", RUN_TIME, 9),
    ]
    return make_source(**golden_tables() | {"report_requests": requests})


def report_row_counts(output_dir):
    return [
        len(read_report(folder))
        for folder in sorted(output_dir.glob("reports/request_id=*"))
    ]


def test_interrupted_request_batch_is_committed_exactly_once(
    spark, three_requests, tmp_path
):
    args = spark, three_requests, str(tmp_path)
    with pytest.raises(Stopped), stopping_before_file(SUCCESS_MARKER):
        requested_run_status(*args)
    assert report_row_counts(tmp_path) == [2, 2, 0] and not list(
        tmp_path.rglob(SUCCESS_MARKER)
    )

    requested_run_status(*args)
    assert report_row_counts(tmp_path) == [2, 2, 0]
    assert spark.read.json(str(tmp_path / "status")).count() == 3
    parts = json.loads((tmp_path / "status" / SUCCESS_MARKER).read_text())[
        "report_parts"
    ]
    assert {tmp_path / "reports" / part for part in parts} == set(
        tmp_path.glob("reports/*/*.csv")
    )
    committed_mtimes = get_file_mtimes(tmp_path)
    with pytest.raises(FileExistsError, match="already holds"):
        requested_run_status(*args)
    assert get_file_mtimes(tmp_path) == committed_mtimes


def test_request_retry_after_failed_commit_does_not_duplicate_rows(
    spark, three_requests, tmp_path
):
    save = DataFrameWriter.save
    failures = [OSError("the store went away during the commit")]

    def fail_after_first_write(writer, *args, **kwargs):
        save(writer, *args, **kwargs)
        if failures:
            raise failures.pop()

    with mock.patch.object(DataFrameWriter, "save", fail_after_first_write):
        status_df = requested_run_status(spark, three_requests, str(tmp_path))
    assert [row.status for row in sorted(status_df.collect())] == [
        "OK",
        "OK",
        "WARNING",
    ]
    assert report_row_counts(tmp_path) == [2, 2, 0] and not failures


def test_request_batch_does_not_overwrite_unrelated_files(
    spark, three_requests, tmp_path
):
    (tmp_path / "reports").mkdir()
    (tmp_path / "reports" / "budget.csv").write_text("kept")
    original_mtimes = get_file_mtimes(tmp_path)
    with pytest.raises(FileExistsError, match="no batch has written"):
        requested_run_status(spark, three_requests, str(tmp_path))
    assert get_file_mtimes(tmp_path) == original_mtimes


def test_read_or_compute_ignores_committed_task_output_from_killed_job(spark, tmp_path):
    spark.range(5).write.parquet(
        f"{tmp_path}/ids/_temporary/0/task_202401290000_0001_m_000000"
    )
    ids_df = read_or_compute(
        spark, Folder(spark, str(tmp_path)), "ids", lambda: spark.range(2)
    )
    assert ids_df.count() == 2


def test_report_writes_run_concurrently_with_one_job_each(
    spark, golden_source, tmp_path
):
    original_write = daily.write_report_csv
    start_barrier = Barrier(4, timeout=60)

    def write_after_barrier(*args):
        start_barrier.wait()
        return original_write(*args)

    as_of = RUN_TIME.replace(second=41)
    with mock.patch.object(daily, "write_report_csv", write_after_barrier):
        run = daily.run_daily_reports(spark, golden_source, str(tmp_path), as_of)
    counts = [
        (step.rows, step.teams, step.zero_rows)
        for _, step in sorted(run.outcomes.items())
    ]
    assert (run.status, counts) == ("WARNING", [(2, 2, 0)] * 2 + [(0, 0, 0)] * 2)
    tracker = spark.sparkContext.statusTracker()
    job_ids = [
        tracker.getJobIdsForGroup(f"{name}_{run.run_id}") for name in run.reports
    ]
    assert list(map(len, job_ids)) == [1] * 4


def test_concurrent_tasks_inherit_scheduler_pool_and_preserve_caller_job_group(spark):
    sc = spark.sparkContext
    keys = ("spark.scheduler.pool", "spark.jobGroup.id")

    def get_properties():
        return list(map(sc.getLocalProperty, keys))

    sc.setLocalProperty(keys[0], "nightly")
    try:
        futures = run_concurrently(
            spark, {"a": get_properties, "b": mock.Mock(side_effect=Stopped)}
        )
        assert (futures["a"].result(), get_properties()) == (
            ["nightly", "a"],
            ["nightly", None],
        )
        assert isinstance(futures["b"].exception(), Stopped)
    finally:
        sc.setLocalProperty(keys[0], None)


def test_observed_counts_are_exact_with_zero_activity_rows_or_high_team_cardinality(
    spark,
):
    def observe(df):
        observed = ObservedActivity(df, "desk", ["team_name"])
        observed.rows.write.format("noop").mode("append").save()
        return list(observed.summary().values())

    rows = [("", 1), (None, 0), ("B", 0), ("B", 0), ("A", 2)]
    df = create_literal_df(spark, rows, "team_name string, total_mentions long")
    assert observe(df) == [5, 3, 3, "desk: 5 rows | zero-rows: 3 (B…)"]
    assert observe(df.filter("total_mentions > 0")) == [
        2,
        2,
        0,
        "desk: 2 rows | zero-rows: 0",
    ]
    high_cardinality_df = spark.range(5000).select(
        F.col("id").cast("string").alias("team_name")
    )
    with mock.patch.object(activity, "TEAM_SKETCH_BITS", 6):
        assert observe(high_cardinality_df)[:3] == [5000, 5000, 0]

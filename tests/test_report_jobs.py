"""Tests for the CSV report jobs and the report archive loader."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from terracetalk import LEAGUES, SourceError, Tables, open_tables
from terracetalk.cli import main
from terracetalk.jobs import daily, requests
from terracetalk.jobs.archive import load_report_archive
from terracetalk.jobs.backfill import backfill_table, report_backfill
from terracetalk.jobs.history import report_history_upsert
from terracetalk.jobs.league import league_report
from terracetalk.jobs.run_status import read_run_statuses
from terracetalk.plans.reports import all_reports
from terracetalk.schemas import LINKS, MENTION_TABLES, REPORT_COLUMNS, REPORT_REQUESTS
from terracetalk.sources.lineup_files import LineupFileError
from terracetalk.storage.files import Folder
from terracetalk.storage.report_files import write_report_csv
from terracetalk.storage.scratch import materialize
from tests.samples import (
    CUMULATIVE_WINDOW,
    GOLDEN_LINEUP_CSV,
    RUN_TIME,
    TRAILING_WINDOW,
    jan_utc,
    golden_tables,
)
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    read_report,
    collect_rows,
    run_sql,
)

RUN_ID = "20240129_120000"

HEADER_LINE = ",".join(REPORT_COLUMNS) + "\n"
GOLDEN_CSV = (
    "Alpha FC,1,Alpha FC,team,4,2,1,0,0.75,7,28,3,3,0.25,38,12.67,0.013,50.0,25.0,19.3,47.66,"
    "bundesliga,2024-01-28 09:00:00+00:00,2024-01-29 09:00:00+00:00\n"
    "Beta FC,2,Ana One,player,2,1,0,1,0.375,3,10,2,2,0.5,15,7.5,0.007,50.0,0.0,22.79,25.08,"
    "bundesliga,2024-01-28 09:00:00+00:00,2024-01-29 09:00:00+00:00\n"
)


def read_run_status(folder, attempt="run"):
    return json.loads(
        (folder / f"{attempt}_status_{RUN_ID}.json").read_text(encoding="utf-8")
    )


def read_request_statuses(folder):
    lines = "".join(
        part_file.read_text() for part_file in folder.glob("status/*.json")
    ).splitlines()
    return {record["request_id"]: record for record in map(json.loads, lines)}


def test_league_report_matches_golden_csv(spark, golden_source, tmp_path):
    league_report(spark, golden_source, "bundesliga", TRAILING_WINDOW, str(tmp_path))
    league_report(spark, golden_source, "bundesliga", CUMULATIVE_WINDOW, str(tmp_path))
    assert len(read_report(tmp_path / "bundesliga_cumulative_20240129_090000")) == 2
    (part_file,) = tmp_path.glob("bundesliga_trailing_24h_20240129_090000/*.csv")
    assert part_file.read_text() == HEADER_LINE + GOLDEN_CSV


def test_league_report_is_empty_without_lineup_and_rejects_unknown_league(
    spark, awkward_source
):
    assert league_report(
        spark, awkward_source, "champions_league", CUMULATIVE_WINDOW
    ).isEmpty()
    with pytest.raises(ValueError, match="unknown league"):
        league_report(spark, awkward_source, "sunday_league", CUMULATIVE_WINDOW)


def test_daily_run_writes_sorted_reports_and_run_status(
    spark, awkward_source, tmp_path
):
    reports_df = daily.daily_report_run(
        spark, awkward_source, RUN_TIME, output_dir=str(tmp_path)
    )
    assert_matches_definition(reports_df, awkward_source, "all_reports")

    expected_order_sql = """
        SELECT report, list(entity_id ORDER BY tag_team NULLS LAST, total_mentions DESC, entity_id)
        FROM {{all_reports}} JOIN {{league_rosters}} USING (league, entity_id) GROUP BY report
    """
    status = read_run_status(tmp_path)
    assert (status["status"], len(status["steps"])) == ("OK", 4)
    for report, entity_ids in collect_rows(run_sql(awkward_source, expected_order_sql)):
        csv_rows = read_report(tmp_path / f"{report}_{RUN_ID}")
        assert tuple(csv_rows[0]) == REPORT_COLUMNS
        assert [int(row["entity_id"]) for row in csv_rows] == entity_ids
        assert status["steps"][report]["rows"] == len(entity_ids)
        assert status["steps"][report]["line"].startswith(
            f"{report}: {len(entity_ids)} rows"
        )


def test_missing_lineup_fails_only_its_league_and_recovers_on_retry(
    spark, golden_source, tmp_path, capsys
):
    (tmp_path / "bl.csv").write_text(GOLDEN_LINEUP_CSV)
    output_dir = tmp_path / "out"
    command = f"daily --source {golden_source} --output-dir {output_dir} --as-of 2024-01-29T12:00"
    command += (
        f" --lineup bundesliga={tmp_path}/bl.csv champions_league={tmp_path}/cl.csv"
    )

    def read_outcomes(attempt="run"):
        steps = sorted(read_run_status(output_dir, attempt)["steps"].items())
        return [(outcome["status"], outcome["kept"]) for _, outcome in steps]

    assert main(command.split(), spark) == 1
    assert "bundesliga_trailing_24h: 2 rows | zero-rows: 0" in capsys.readouterr().out
    assert read_outcomes() == [("OK", False)] * 2 + [("FAILED", False)] * 2
    assert (
        "cl.csv"
        in (output_dir / f"champions_league_cumulative_{RUN_ID}_error.txt").read_text()
    )

    (tmp_path / "cl.csv").write_text("team;player\n")
    assert main(command.split(), spark) == 0
    assert read_outcomes("earlier") == [("OK", False)] * 2 + [("FAILED", False)] * 2
    assert read_outcomes() == [("OK", True)] * 2 + [("WARNING", False)] * 2
    (empty_report_file,) = output_dir.glob(
        f"champions_league_cumulative_{RUN_ID}/*.csv"
    )
    assert empty_report_file.read_text() == HEADER_LINE


def test_failed_write_does_not_block_other_reports(spark, golden_source, tmp_path):
    (tmp_path / f"bundesliga_cumulative_{RUN_ID}").write_text("in the way")
    run = daily.run_daily_reports(spark, golden_source, str(tmp_path), RUN_TIME)
    assert (run.status, len(run.summary)) == ("FAILED", 3)
    assert "already exists" in run.outcomes["bundesliga_cumulative"].error


def test_unreachable_source_aborts_run_and_records_failure(spark, tmp_path):
    with pytest.raises(SourceError):
        daily.run_daily_reports(spark, tmp_path / "nowhere", str(tmp_path), RUN_TIME)
    status = read_run_status(tmp_path)
    assert status["status"] == "FAILED"
    assert "entities cannot be read" in status["steps"]["db_connect"]["error"]
    assert (
        "| db_connect | FAILED | 0 |"
        in (tmp_path / f"run_status_{RUN_ID}.md").read_text()
    )
    steps_df = read_run_statuses(spark, str(tmp_path)).drop("started_at", "error")
    assert collect_rows(steps_df) == [(RUN_ID, "db_connect", 1, False, False, 0, 0.0)]


def test_rerun_after_late_data_is_consistent_with_existing_files(
    spark, golden_source, tmp_path
):
    tables = open_tables(spark, golden_source)
    partial_tables = tables.replace({LINKS: tables.links.filter("entity_id = 1")})
    daily.daily_report_run(spark, partial_tables, RUN_TIME, output_dir=str(tmp_path))
    rerun_start = datetime.now(UTC)
    rerun_rows = daily.daily_report_run(
        spark, tables, RUN_TIME, output_dir=str(tmp_path)
    ).collect()

    steps = read_run_statuses(spark, str(tmp_path)).toArrow().to_pylist()
    assert [(step["step_no"], step["row_count"]) for step in steps] == [
        *enumerate([1, 1, 0, 0], 1)
    ]
    for step in steps:
        csv_rows = read_report(tmp_path / f"{step['step']}_{RUN_ID}")
        assert (
            step["row_count"]
            == len(csv_rows)
            == [row.report for row in rerun_rows].count(step["step"])
        )
        assert (step["ok"], step["db_connected"], step["error"]) == (True, True, "")
        assert (
            0
            < step["seconds"]
            < (datetime.now(UTC) - step["started_at"]).total_seconds()
        )
        assert step["started_at"] >= rerun_start


def test_all_report_jobs_accept_lineup_files(spark, make_source, tmp_path):
    request_rows = [
        (i, league, None, "trailing_24h", RUN_TIME, 9)
        for i, league in enumerate(LEAGUES)
    ]
    tables = open_tables(
        spark, make_source(**golden_tables(), report_requests=request_rows)
    )
    source = Tables(
        spark,
        frames={name: tables.read(name) for name in (*MENTION_TABLES, REPORT_REQUESTS)},
    )
    (tmp_path / "bundesliga").write_text(GOLDEN_LINEUP_CSV)
    (tmp_path / "champions_league").write_text("club;player\n")
    lineup_kwargs = {
        "lineup_paths": {league: str(tmp_path / league) for league in LEAGUES}
    }

    def collect_teams(df):
        return sorted(collect_rows(df.select("entity_id", "team_name").distinct()))

    expected = [(1, "Alpha FC"), (2, "Beta FC")]
    assert (
        collect_teams(
            league_report(spark, source, "bundesliga", TRAILING_WINDOW, **lineup_kwargs)
        )
        == expected
    )
    assert (
        collect_teams(report_history_upsert(spark, source, [RUN_TIME], **lineup_kwargs))
        == expected
    )
    day = RUN_TIME.date()
    backfill_dir = str(tmp_path / "past")
    with pytest.raises(
        LineupFileError, match="champions_league is rejected: missing_column"
    ):
        report_backfill(
            spark, source, day, day, output_dir=backfill_dir, **lineup_kwargs
        )
    assert collect_teams(backfill_table(spark, backfill_dir).read()) == expected
    status_df = requests.requested_run_status(spark, source, **lineup_kwargs).select(
        "request_id", "status"
    )
    assert sorted(collect_rows(status_df)) == [(0, "OK"), (1, "FAILED")]


def test_report_requests_write_reports_and_statuses(spark, awkward_source, tmp_path):
    status_df = requests.requested_run_status(spark, awkward_source, str(tmp_path))
    assert_matches_definition(status_df, awkward_source, "requested_run_status")

    statuses = read_request_statuses(tmp_path)
    assert {record["status"] for record in statuses.values()} == {
        "OK",
        "WARNING",
        "FAILED",
    }
    for request_id, record in statuses.items():
        report_dir = tmp_path / f"reports/request_id={request_id}"
        failed = record["status"] == "FAILED"
        assert (report_dir.exists(), record["error"] is None) == (
            not failed,
            not failed,
        )
        assert len(read_report(report_dir)) == record["row_count"]
        assert all(
            part_file.read_text().startswith(HEADER_LINE)
            for part_file in report_dir.glob("*.csv")
        )


def test_runtime_error_fails_only_the_affected_request(spark, make_source, tmp_path):
    tables = golden_tables()
    tables["vw_tweets"].append(
        (10, jan_utc("20 12:00"), 2**62, 2**62, 0, jan_utc("20 12:00"))
    )
    tables["report_requests"] = [
        (1, "bundesliga", None, "cumulative", RUN_TIME, 9),
        (2, "bundesliga", None, "trailing_24h", RUN_TIME, 9),
    ]
    status_df = requests.requested_run_status(
        spark, make_source(**tables), str(tmp_path)
    )
    expected = [(1, "FAILED", "report_error", 0, 0, 0), (2, "OK", None, 2, 2, 6)]
    assert sorted(collect_rows(status_df)) == expected
    assert "overflow" in read_request_statuses(tmp_path)[1]["error"]


def test_archive_round_trip(spark, golden_source, tmp_path):
    team_names = [
        " a\t",
        "a,b",
        '"a"',
        "a\r\nb",
        "a\rb",
        "\n",
        "a\\",
        "#a",
        "null",
        "Łódź 𝄞",
        "",
        None,
    ]
    report_df = materialize(
        all_reports(spark, golden_source, RUN_TIME)
        .withColumn("team_name", F.explode(F.lit(team_names)))
        .withColumns({"entity_id": F.lit(2**62 + 1), "avg_confidence": F.lit(1e-9 / 3)})
        .drop("report")
    )
    archive_dir = tmp_path / "archive"
    table_dir = str(tmp_path / "table")
    write_report_csv(
        report_df, Folder(spark, str(archive_dir)), f"my_report_24h_{RUN_ID}"
    )
    for non_report_file in (
        f"run_status_{RUN_ID}.json",
        f"other_{RUN_ID}_error.txt",
        "notes.csv",
    ):
        (archive_dir / non_report_file).write_text("not,a\nreport")

    loaded_df = load_report_archive(spark, str(archive_dir), table_dir)
    assert collect_rows(loaded_df.select("run_id", "report").distinct()) == [
        (RUN_ID, "my_report_24h")
    ]
    expected_df = report_df.withColumn("team_name", F.nullif("team_name", F.lit("")))
    assert_same_rows(loaded_df.drop("run_id", "report"), expected_df)

    (archive_dir / "single_file_20240128_120000.csv").write_text(
        HEADER_LINE + GOLDEN_CSV
    )
    assert (
        load_report_archive(spark, str(archive_dir), table_dir).count()
        == report_df.count() + 2
    )


def test_archive_rejects_mismatched_header(spark, tmp_path):
    header = HEADER_LINE.replace("total_likes", "total_hearts")
    (tmp_path / f"report_{RUN_ID}.csv").write_text(header + GOLDEN_CSV)
    with pytest.raises(Exception, match="header does not conform"):
        load_report_archive(spark, str(tmp_path))

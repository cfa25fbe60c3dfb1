"""Test that the CLI passes options to jobs and fails clearly on invalid input."""

import inspect
from datetime import date, timedelta
from unittest import mock

import pytest

from terracetalk import Database, ParquetFolder, TimeWindow, cli
from terracetalk.storage.versioned import VersionedTable
from tests.samples import jan_utc

WINDOW_ARGS = "--start 2024-01-20 --end 2024-01-21T02:00+02:00"
WINDOW = TimeWindow(jan_utc("20 00:00"), jan_utc("21 00:00"))


@pytest.mark.parametrize(
    ("command", "job", "expected"),
    [
        (
            f"league --source s --league bundesliga {WINDOW_ARGS}",
            "league_report",
            {"window": WINDOW},
        ),
        (
            f"extract --source s {WINDOW_ARGS}",
            "source_window_extract",
            {"window": WINDOW},
        ),
        ("requests --source s", "requested_run_status", {"source": "s"}),
        (
            "audit --source jdbc:x",
            "source_integrity_audit",
            {"source": Database("jdbc:x")},
        ),
        (
            "facts --source s --day 2024-01-05",
            "mention_fact_table",
            {"day": date(2024, 1, 5)},
        ),
        ("transfers --source s", "player_transfer_history", {"source": "s"}),
        ("status", "read_run_statuses", {}),
        ("ledger", "read_report_ledger", {}),
        ("bucket --source s --buckets 64", "bucketed_source_copy", {"buckets": 64}),
        (
            "mirror --source s --mark 2024-01-20",
            "source_mirror_sync",
            {"marks": [jan_utc("20 00:00")]},
        ),
        (
            "league-extract --source s --league bundesliga --day-column dt --day-zone CET",
            "league_source_extract",
            {"source": ParquetFolder("s", "dt", "CET")},
        ),
        (
            "requests --source s --lineup bundesliga=bl.csv",
            "requested_run_status",
            {"lineup_paths": {"bundesliga": "bl.csv"}},
        ),
        ("archive --archive-dir a", "load_report_archive", {"archive_dir": "a"}),
        (
            "history --source s --league bundesliga --as-of 2024-01-20T09:30",
            "report_history_upsert",
            {"run_times": [jan_utc("20 09:30")]},
        ),
        (
            "backfill --source s --first-day 2024-01-01 --last-day 2024-01-02 --cutoff-hour 0",
            "report_backfill",
            {"last_day": date(2024, 1, 2), "cutoff_hour": 0},
        ),
    ],
)
def test_options_are_passed_to_job(spark, command, job, expected):
    signature = inspect.signature(getattr(cli, job))
    with mock.patch.object(cli, job, return_value=spark.range(0)) as mock_job:
        assert cli.main([*command.split(), "--output-dir", "out"], spark) == 0
    arguments = signature.bind(
        *mock_job.call_args.args, **mock_job.call_args.kwargs
    ).arguments
    assert {name: arguments[name] for name in expected} == expected
    assert arguments["output_dir"] == "out"


def test_stream_processes_landing_directory(spark, golden_source, tmp_path):
    command = f"stream tweet-intake --source {golden_source} --output-dir {tmp_path} --landing"
    assert cli.main([*command.split(), str(tmp_path / "mistyped")], spark) == 1
    assert cli.main([*command.split(), golden_source], spark) == 0
    assert VersionedTable(spark, str(tmp_path / "tweets")).read().count() == 4


def test_max_delay_is_passed_to_stream_job(spark):
    mock_job_class = mock.Mock()
    command = (
        "stream mention-join --source s --landing in --output-dir out --max-delay 36"
    )
    with mock.patch.dict(cli.STREAM_JOBS, {"mention-join": mock_job_class}):
        assert cli.main(command.split(), spark) == 0
    assert mock_job_class.call_args.kwargs == {"max_delay": timedelta(hours=36)}


@pytest.mark.parametrize(
    "command",
    [
        "daily --cutoff-hour 24",
        "daily --lineup sunday_league=squad.csv",
        "extract --start 2024-01-02 --end 2024-01-01",
    ],
)
def test_invalid_options_are_rejected_before_spark_starts(command):
    with pytest.raises(SystemExit, match="2"):
        cli.main([*command.split(), "--source", "s", "--output-dir", "out"])

"""Command-line interface with one subcommand per schedulable job."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from terracetalk.jobs.archive import load_report_archive
from terracetalk.jobs.backfill import report_backfill
from terracetalk.jobs.buckets import bucketed_source_copy
from terracetalk.jobs.daily import run_daily_reports
from terracetalk.jobs.erasure import erase_tweets
from terracetalk.jobs.extract import league_source_extract, source_window_extract
from terracetalk.jobs.facts import mention_fact_table
from terracetalk.jobs.history import report_history_upsert
from terracetalk.jobs.league import league_report
from terracetalk.jobs.mirror import source_mirror_sync
from terracetalk.jobs.repair import repair_mirror
from terracetalk.jobs.requests import requested_run_status
from terracetalk.jobs.rollup import incremental_daily_rollup
from terracetalk.jobs.run_status import read_run_statuses
from terracetalk.jobs.transfers import player_transfer_history
from terracetalk.leagues import LEAGUES, get_league
from terracetalk.operators.activity import FAILED
from terracetalk.quality.integrity import source_integrity_audit
from terracetalk.session import build_session
from terracetalk.sources.database import Database
from terracetalk.sources.lineup_files import LineupFileError
from terracetalk.sources.parquet import ParquetFolder
from terracetalk.sources.tables import Source, SourceError, open_tables
from terracetalk.storage.report_files import read_report_ledger
from terracetalk.streaming.alerts import UnscoredLinks
from terracetalk.streaming.intake import LineupUpdates, TweetIntake
from terracetalk.streaming.job import MAX_DELAY
from terracetalk.streaming.mentions import MentionJoin
from terracetalk.streaming.sessions import BuzzSessions
from terracetalk.streaming.streaks import NegativeStreaks
from terracetalk.streaming.totals import HourlyMentions, LiveReports, TrailingHype
from terracetalk.windows import CUTOFF_HOUR, HOUR, TimeWindow, as_utc

log = logging.getLogger(__name__)

# Spark JDBC options read from environment variables to keep credentials off the command line.
CREDENTIAL_VARIABLES = {
    "user": "TERRACETALK_DB_USER",
    "password": "TERRACETALK_DB_PASSWORD",
}

# Options that describe the partition layout of a Parquet source.
LAYOUT_SETTINGS = ("day_column", "arrival_column", "day_zone")

STREAM_JOBS = {
    "buzz-sessions": BuzzSessions,
    "hourly-mentions": HourlyMentions,
    "lineup-updates": LineupUpdates,
    "live-reports": LiveReports,
    "mention-join": MentionJoin,
    "negative-streaks": NegativeStreaks,
    "trailing-hype": TrailingHype,
    "tweet-intake": TweetIntake,
    "unscored-links": UnscoredLinks,
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one job. Return exit code 1 on a source or lineup error, or if a daily report failed."""
    parser = _build_parser()
    options = vars(parser.parse_args(arguments))
    job = options.pop("job")
    if "start" in options:
        if options["start"] >= options["end"]:
            parser.error("--start must lie before --end")
        options["window"] = TimeWindow(options.pop("start"), options.pop("end"))
    if "lineup" in options:
        options["lineup_paths"] = dict(options.pop("lineup"))
    if layout := {name: options.pop(name) for name in options.keys() & LAYOUT_SETTINGS}:
        if not isinstance(options["source"], str):
            parser.error(
                "partition columns and --day-zone describe a folder, not a database"
            )
        options["source"] = ParquetFolder(options["source"], **layout)
    try:
        result = job(spark or build_session(), **options)
    except (SourceError, LineupFileError) as error:
        log.error("%s", error)
        return 1
    if isinstance(result, DataFrame):
        result.show()
        return 0
    return result


def _run_daily(spark: SparkSession, **options) -> int:
    run = run_daily_reports(spark, **options)
    print(f"run {run.run_id}: {run.status}", *run.summary, sep="\n")
    return int(run.status == FAILED)


def _run_history(spark: SparkSession, as_of: datetime, **options) -> DataFrame:
    return report_history_upsert(spark, run_times=[as_of], **options)


def _run_mirror(spark: SparkSession, mark: datetime, **options) -> DataFrame:
    return source_mirror_sync(spark, marks=[mark], **options)


def _run_repair(spark: SparkSession, output_dir: str, **options) -> DataFrame:
    return repair_mirror(spark, mirror_dir=output_dir, **options)


def _run_erase(spark: SparkSession, tweet_ids: str, **options) -> DataFrame:
    ids_to_erase = spark.read.csv(tweet_ids, "tweet_id long", mode="FAILFAST")
    return erase_tweets(spark, ids_to_erase, **options)


def _run_rollup(spark: SparkSession, **options) -> DataFrame:
    return incremental_daily_rollup(spark, load_starts=[], **options)


def _run_stream(
    spark: SparkSession,
    name: str,
    source: Source,
    landing: str,
    output_dir: str,
    as_of: datetime,
    every: str | None,
    max_delay: timedelta,
) -> int:
    job_class = STREAM_JOBS[name]
    job_kwargs = (
        {"as_of": as_of} if job_class is LiveReports else {"max_delay": max_delay}
    )
    job = job_class(open_tables(spark, source), output_dir, **job_kwargs)
    if every:
        job.start(job.file_feeds(landing), processingTime=every).awaitTermination()
    else:
        job.catch_up(landing)
    return 0


def _parse_source(text: str) -> Source:
    if not text.startswith("jdbc:"):
        return text
    env_vars = CREDENTIAL_VARIABLES.items()
    return Database(
        text, {key: os.environ[name] for key, name in env_vars if name in os.environ}
    )


def _parse_timestamp(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _parse_hours(text: str) -> timedelta:
    if not 0 <= float(text) < float("inf"):
        raise ValueError(text)
    return float(text) * HOUR


def _parse_league_file(text: str) -> tuple[str, str]:
    league, path = text.split("=", 1)
    return get_league(league).name, path


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="terracetalk", epilog="Times without a zone are in UTC."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    timestamp_arg = {"type": _parse_timestamp}
    date_arg = {"type": date.fromisoformat}
    hour_arg = {"type": int, "choices": range(24), "metavar": "HOUR"}
    no_default = {"default": argparse.SUPPRESS}
    option_specs = {
        "name": {"choices": STREAM_JOBS},
        "--source": {
            "type": _parse_source,
            "required": True,
            "help": "folder of tables, or JDBC URL",
        },
        "--output-dir": {"required": True},
        "--day-column": {
            **no_default,
            "help": "the source's partition column for the tweets' dates",
        },
        "--arrival-column": {
            **no_default,
            "help": "its partition column for the dates of arrival",
        },
        "--day-zone": {**no_default, "help": "the time zone of those dates"},
        "--archive-dir": {"required": True},
        "--mirror-dir": {"required": True},
        "--reports-dir": {"required": True, "help": "the output folder of a backfill"},
        "--tweet-ids": {
            "required": True,
            "help": "text files with one id on each line",
        },
        "--mark": {
            **timestamp_arg,
            "required": True,
            "help": "copy the rows that arrived before this",
        },
        "--buckets": {"type": int, "help": "by default, one for ten million links"},
        "--landing": {
            "required": True,
            "help": "folder in which the streamed tables' files land",
        },
        "--every": {"help": "keep running, at an interval such as '1 minute'"},
        "--max-delay": {
            "type": _parse_hours,
            "default": MAX_DELAY,
            "help": "hours to await late rows",
        },
        "--as-of": {
            **timestamp_arg,
            "default": datetime.now(UTC),
            "help": "run time; now by default",
        },
        "--cutoff-hour": {
            **hour_arg,
            "default": CUTOFF_HOUR,
            "help": "when reporting days end",
        },
        "--league": {"choices": LEAGUES, "required": True},
        "--lineup": {
            "type": _parse_league_file,
            "nargs": "+",
            "default": [],
            "metavar": "LEAGUE=FILE",
        },
        "--start": {**timestamp_arg, "required": True},
        "--end": {**timestamp_arg, "required": True},
        "--first-day": {**date_arg, "required": True},
        "--last-day": {**date_arg, "required": True},
        "--from-day": {**date_arg, "help": "leave earlier days as they are"},
        "--day": {**date_arg, "help": "replace only this day"},
    }

    def add_command(name: str, job: Callable, description: str, options: str) -> None:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(job=job)
        layout_options = (
            ("--day-column", "--arrival-column", "--day-zone")
            if "--source" in options
            else ()
        )
        for option in (*options.split(), *layout_options, "--output-dir"):
            subparser.add_argument(option, **option_specs[option])

    window_args = "--start --end"
    report_args = "--source --lineup"
    date_range_args = "--first-day --last-day --cutoff-hour"
    stream_args = "--landing --every --max-delay"
    add_command(
        "daily",
        _run_daily,
        "write the daily reports",
        f"{report_args} --as-of --cutoff-hour",
    )
    add_command(
        "status", read_run_statuses, "show how the daily runs in a folder went", ""
    )
    add_command(
        "ledger", read_report_ledger, "show which reports in a folder are finished", ""
    )
    add_command(
        "league",
        league_report,
        "write one league's report",
        f"{report_args} {window_args} --league",
    )
    add_command(
        "requests", requested_run_status, "write the requested reports", report_args
    )
    add_command(
        "backfill",
        report_backfill,
        "rebuild the reports of past days",
        f"{report_args} {date_range_args}",
    )
    add_command(
        "history",
        _run_history,
        "merge a run into the history",
        f"{report_args} --as-of --league",
    )
    add_command(
        "transfers", player_transfer_history, "store each player's spells", "--source"
    )
    add_command(
        "rollup", _run_rollup, "add new arrivals to the daily counts", "--source"
    )
    add_command(
        "facts", mention_fact_table, "store the joined mentions", "--source --day"
    )
    add_command(
        "extract",
        source_window_extract,
        "copy what a window needs",
        f"--source {window_args}",
    )
    add_command(
        "league-extract",
        league_source_extract,
        "copy a league's rows",
        "--source --league",
    )
    add_command(
        "mirror",
        _run_mirror,
        "bring a mirror of the source up to a mark",
        "--source --mark",
    )
    add_command(
        "repair",
        _run_repair,
        "mend the days on which a mirror has drifted",
        "--source --from-day",
    )
    add_command(
        "bucket",
        bucketed_source_copy,
        "copy the source into buckets",
        "--source --buckets",
    )
    add_command(
        "erase",
        _run_erase,
        "erase tweets from a mirror",
        "--tweet-ids --mirror-dir --reports-dir",
    )
    add_command(
        "audit", source_integrity_audit, "set bad source rows aside", "--source"
    )
    add_command("archive", load_report_archive, "load written reports", "--archive-dir")
    add_command(
        "stream",
        _run_stream,
        "run a streaming job",
        f"name --source --as-of {stream_args}",
    )
    return parser

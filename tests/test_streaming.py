"""Tests that streaming jobs match batch results regardless of micro-batch boundaries or restarts."""

import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from terracetalk import open_tables
from terracetalk.schemas import LINKS, SENTIMENTS, TWEETS
from terracetalk.streaming.alerts import UnscoredLinks
from terracetalk.streaming.intake import TweetIntake
from terracetalk.streaming.mentions import MentionJoin
from terracetalk.streaming.replay import replay
from terracetalk.streaming.sessions import BuzzSessions
from terracetalk.streaming.streaks import NegativeStreaks
from terracetalk.streaming.totals import HourlyMentions, LiveReports, TrailingHype
from terracetalk.windows import DAY, MICROSECOND
from tests.samples import jan_utc, sample_time_kwargs, write_rows
from tests.support import (
    assert_matches_definition,
    collect_rows,
    read_source_rows,
    stopping_before_commit,
)


def write_landing_file(landing_dir, table, file_index, rows):
    write_rows(landing_dir / f"{table}.parquet" / f"{file_index}.parquet", table, rows)


@pytest.mark.parametrize(
    ("job_type", "definition"),
    [
        (TweetIntake, "stream_tweet_intake"),
        (HourlyMentions, "hourly_mentions"),
        (TrailingHype, "stream_trailing_24h_hype"),
        (LiveReports, "all_reports"),
        (BuzzSessions, "stream_buzz_sessions"),
        (NegativeStreaks, "stream_negative_streaks"),
    ],
)
def test_recovers_from_failure_between_commits_with_out_of_order_input(
    spark, awkward_source, tmp_path, job_type, definition
):
    (table,) = job_type.streamed
    rows = read_source_rows(awkward_source, table)
    random.Random(11).shuffle(rows)

    def restart_job():
        tables = open_tables(spark, awkward_source)
        job = job_type(tables, str(tmp_path / "job"), **sample_time_kwargs(job_type))
        job.catch_up(str(tmp_path))
        return job

    write_landing_file(tmp_path, table, 0, rows[0::3])
    restart_job()
    write_landing_file(tmp_path, table, 1, rows[1::3])
    with stopping_before_commit(2), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        restart_job()
    write_landing_file(tmp_path, table, 2, rows[2::3])
    assert_matches_definition(restart_job().result(), awkward_source, definition)


@pytest.mark.parametrize(
    ("job_type", "definition"),
    [
        (MentionJoin, "stream_mention_join"),
        (UnscoredLinks, "stream_unscored_links"),
        (NegativeStreaks, "stream_negative_streaks"),
    ],
)
def test_replay_in_arrival_order_resumes_after_failure(
    spark, awkward_source, tmp_path, job_type, definition
):
    row_count = sum(
        len(read_source_rows(awkward_source, table)) for table in job_type.streamed
    )

    def run_replay():
        return replay(
            job_type, spark, awkward_source, str(tmp_path), load_rows=row_count // 3 + 1
        )

    with stopping_before_commit(2), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_replay()
    assert_matches_definition(run_replay(), awkward_source, definition)


@pytest.mark.parametrize(
    ("job_type", "definition", "load_rows"),
    [
        (TweetIntake, "stream_tweet_intake", None),
        (TweetIntake, "stream_tweet_intake", 150),
        (MentionJoin, "stream_mention_join", None),
        (UnscoredLinks, "stream_unscored_links", None),
        (NegativeStreaks, "stream_negative_streaks", None),
    ],
)
def test_replay_ingests_new_source_rows(
    spark, awkward_source, make_source, tmp_path, job_type, definition, load_rows
):
    partial_tables = {
        table: read_source_rows(awkward_source, table)[::2]
        for table in job_type.streamed
    }
    static_tables = {LINKS: read_source_rows(awkward_source, LINKS)}
    replay(
        job_type,
        spark,
        make_source(**static_tables | partial_tables),
        str(tmp_path),
        load_rows,
    )
    for _ in range(2):
        result_df = replay(job_type, spark, awkward_source, str(tmp_path), load_rows)
        assert_matches_definition(result_df, awkward_source, definition)


def test_replay_detects_new_row_when_hourly_count_is_unchanged(
    spark, make_source, tmp_path
):
    tweets = [
        (tweet_id, jan_utc("10 12:00"), 0, 0, 0, jan_utc("10 12:30"))
        for tweet_id in (1, 2, 3)
    ]
    for source_rows in (tweets[:2], tweets[1:]):
        ingested_df = replay(
            TweetIntake, spark, make_source(vw_tweets=source_rows), str(tmp_path)
        )
    assert sorted(row[0] for row in ingested_df.collect()) == [1, 2, 3]


def test_replay_detects_updated_row_with_unchanged_timestamp(
    spark, make_source, tmp_path
):
    for likes in (1, 99):
        source = make_source(
            vw_tweets=[(7, jan_utc("10 12:00"), 0, likes, 0, jan_utc("10 12:05"))]
        )
        ingested_df = replay(TweetIntake, spark, source, str(tmp_path))
    assert sorted(row.like_count for row in ingested_df.collect()) == [1, 99]


@pytest.mark.parametrize("job_type", [HourlyMentions, TrailingHype, LiveReports])
def test_micro_batch_reads_only_referenced_links(
    spark, golden_source, tmp_path, job_type
):
    """Links and tweets that the batch does not reference raise an error if evaluated."""
    tables = open_tables(spark, golden_source)

    def raise_on_read_unless(df, column, condition):
        return df.withColumn(
            column, F.when(condition, df[column]).otherwise(F.raise_error("read"))
        )

    static_tables = tables.replace(
        {
            LINKS: raise_on_read_unless(
                tables.links, "tweet_id", F.col("link_id") == 100
            ),
            TWEETS: raise_on_read_unless(
                tables.tweets, "like_count", F.col("tweet_id") == 10
            ),
        }
    )
    write_landing_file(
        tmp_path, SENTIMENTS, 0, read_source_rows(golden_source, SENTIMENTS)[:2]
    )
    job = job_type(static_tables, str(tmp_path / "job"), **sample_time_kwargs(job_type))
    job.catch_up(str(tmp_path))
    assert {row.total_mentions for row in job.result().collect()} == {2}


def test_links_stay_in_state_only_until_scored_or_overdue(
    spark, golden_source, tmp_path
):
    links = [
        (1, jan_utc("01 12:00")),
        (2, jan_utc("01 12:00")),
        (3, jan_utc("03 12:00")),
        (4, jan_utc("03 12:00")),
    ]
    write_landing_file(
        tmp_path,
        LINKS,
        0,
        [(link_id, None, None, linked_at) for link_id, linked_at in links],
    )
    sentiments = [
        (1, 1, None, 1.0, jan_utc("01 13:00")),
        (2, 3, "", 1.0, jan_utc("03 11:00")),
    ]
    write_landing_file(
        tmp_path, SENTIMENTS, 0, [*sentiments, (9, 6, None, None, jan_utc("01 11:30"))]
    )
    job = UnscoredLinks(open_tables(spark, golden_source), str(tmp_path / "job"))

    def get_alerted_link_ids():
        return sorted(row.link_id for row in job.result().collect())

    job.catch_up(str(tmp_path))
    assert (
        get_alerted_link_ids(),
        [row.link_id for row in job.waiting.read().collect()],
    ) == ([2], [4])
    assert sorted(row.link_id for row in job.final_result().collect()) == [2, 4]

    write_landing_file(tmp_path, LINKS, 1, [(5, None, None, jan_utc("09 12:00"))])
    write_landing_file(
        tmp_path, SENTIMENTS, 1, [(3, 5, "neutral", 1.0, jan_utc("09 12:00"))]
    )
    job.catch_up(str(tmp_path))
    assert (get_alerted_link_ids(), job.waiting.read().count()) == ([2, 4], 0)

    # Links arriving a week late are still matched against sentiments from around their event time.
    write_landing_file(
        tmp_path,
        LINKS,
        2,
        [(6, None, None, jan_utc("01 12:00")), (7, None, None, jan_utc("01 12:00"))],
    )
    job.catch_up(str(tmp_path))
    assert get_alerted_link_ids() == [2, 4, 7]

    # Both sentiments arrive a week late; only the one scored by the deadline retracts its alert.
    late_sentiments = [
        (4, 2, None, None, jan_utc("01 13:00")),
        (5, 7, None, None, jan_utc("01 13:00:01")),
    ]
    write_landing_file(tmp_path, SENTIMENTS, 2, late_sentiments)
    job.catch_up(str(tmp_path))
    assert (get_alerted_link_ids(), job.alerts.read().count()) == ([4, 7], 3)


def test_join_matches_within_24_hours_across_dst_then_evicts_state(
    spark, golden_source, tmp_path
):
    linked_at = datetime(2024, 3, 9, 12, tzinfo=UTC)
    weeks_later = datetime(2024, 4, 1, tzinfo=UTC)
    fetch_times = [linked_at + DAY, linked_at + DAY + MICROSECOND, weeks_later]
    job = MentionJoin(open_tables(spark, golden_source), str(tmp_path / "job"))

    # Two streams are weeks ahead. No state may be evicted until the third catches up.
    write_landing_file(
        tmp_path, LINKS, 0, [(1, 1, None, linked_at), (2, 2, None, weeks_later)]
    )
    write_landing_file(
        tmp_path,
        SENTIMENTS,
        0,
        [(1, 1, None, None, linked_at - DAY), (2, 3, None, None, weeks_later)],
    )
    job.catch_up(str(tmp_path))
    assert job.held.read().count() == 4

    write_landing_file(
        tmp_path,
        TWEETS,
        0,
        [(1, None, 0, 0, 0, fetched_at) for fetched_at in fetch_times],
    )
    job.catch_up(str(tmp_path))
    assert collect_rows(job.result().select("fetched_at")) == [(linked_at + DAY,)]
    state_timestamps_df = job.held.read().selectExpr(
        "coalesce(fetched_at, linked_at, scored_at)"
    )
    assert collect_rows(state_timestamps_df) == [(weeks_later,)] * 3

    # A row arriving weeks late still joins with matching rows already evicted from state.
    write_landing_file(tmp_path, SENTIMENTS, 1, [(3, 1, None, None, linked_at)])
    job.catch_up(str(tmp_path))
    assert sorted(row.sentiment_id for row in job.result().collect()) == [1, 3]
    assert job.held.read().count() == 3


def test_streaks_are_recomputed_for_tied_timestamps_and_late_labels(
    spark, make_source, tmp_path
):
    source = make_source(tweet_about_entities=[(1, 1, 7, jan_utc("01 00:00"))])
    job = NegativeStreaks(
        open_tables(spark, source), str(tmp_path / "job"), timedelta(0)
    )

    def run_batch(batch_id, labels, scored_at):
        rows = [
            (sentiment_id, 1, label, None, jan_utc(scored_at))
            for sentiment_id, label in labels.items()
        ]
        write_landing_file(tmp_path, SENTIMENTS, batch_id, rows)
        job.catch_up(str(tmp_path))
        return collect_rows(job.result().select("first_sentiment_id", "streak_length"))

    assert run_batch(
        0, dict.fromkeys([10, 20, 30, 40, 50], "negative"), "02 12:00"
    ) == [(10, 5)]
    assert run_batch(1, {15: None, 20: "negative"}, "02 12:00") == []
    assert run_batch(2, {1: "negative"}, "20 12:00") == [(20, 5)]
    assert run_batch(3, {16: "negative"}, "02 12:00") == [(16, 6)]
    assert run_batch(4, {35: "positive"}, "02 12:00") == []

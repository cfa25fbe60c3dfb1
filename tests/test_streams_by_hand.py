"""Tests for streaming mention aggregations, using small inputs and hand-computed results."""

from datetime import timedelta

from terracetalk.streaming.sessions import stream_buzz_sessions
from terracetalk.streaming.totals import (
    stream_daily_reports,
    stream_hourly_mentions,
    stream_trailing_24h_hype,
)
from tests.samples import RUN_TIME, jan_utc
from tests.support import collect_rows


def test_hourly_mentions(spark, golden_source):
    hourly_df = (
        stream_hourly_mentions(spark, golden_source)
        .filter("entity_id = 1")
        .drop("entity_id")
    )
    assert sorted(collect_rows(hourly_df)) == [
        (jan_utc("28 09:00"), 2, 1, 1, 0, 11),
        (jan_utc("28 21:00"), 1, 1, 0, 0, 4),
        (jan_utc("29 08:00"), 1, 0, 0, 0, 12),
        (jan_utc("29 09:00"), 1, 1, 0, 0, 300),
    ]


def test_trailing_hype_for_positive_then_neutral_mention(spark, golden_source):
    hype_df = (
        stream_trailing_24h_hype(spark, golden_source)
        .filter("entity_id = 2")
        .drop("entity_id")
    )
    assert sorted(collect_rows(hype_df)) == [
        *(
            (jan_utc(window_end), 1, 1, 80.04)
            for window_end in ("28 15:00", "28 21:00")
        ),
        *(
            (jan_utc(window_end), 2, 1, 25.08)
            for window_end in ("29 03:00", "29 09:00")
        ),
        *(
            (jan_utc(window_end), 1, 0, 15.04)
            for window_end in ("29 15:00", "29 21:00")
        ),
    ]


def test_live_reports(spark, golden_source):
    reports_df = stream_daily_reports(spark, golden_source, RUN_TIME)
    columns = [
        "entity_id",
        "team_name",
        "avg_confidence",
        "interest_rate",
        "hype_score",
    ]
    assert sorted(
        collect_rows(
            reports_df.filter("report = 'bundesliga_trailing_24h'").select(columns)
        )
    ) == [
        (1, "Alpha FC", 0.75, 19.3, 47.66),
        (2, "Beta FC", 0.375, 22.79, 25.08),
    ]


def test_session_allows_30_minute_gap_and_requires_five_links(spark, make_source):
    minute_offsets = [0, 0, 30, 60, 90, 121, 122, 123, 124]
    tweet_ids = [7, 7, None, 8, 9, 1, 2, 3, 4]
    timestamps = [
        jan_utc("10 23:00") + timedelta(minutes=offset) for offset in minute_offsets
    ]
    links = [
        (link_id, tweet_ids[link_id], 1, linked_at)
        for link_id, linked_at in enumerate(timestamps)
    ]
    sessions_df = stream_buzz_sessions(spark, make_source(tweet_about_entities=links))
    assert collect_rows(sessions_df) == [
        (1, jan_utc("10 23:00"), jan_utc("11 00:30"), 5, 3)
    ]

"""Test rankings, trends and audits against hand-computed results for a small one-day dataset.

The expected results are independent of the SQL definitions, so these tests catch bugs shared by
the Spark and SQL implementations.
"""

from datetime import date, timedelta

import pytest

from terracetalk.insights import breakdowns, games, rankings, trends
from terracetalk.network import connections, graph
from terracetalk.plans import lineups, metrics, reports
from terracetalk.quality import counting, duplicates, labels, matching
from tests.samples import (
    CUMULATIVE_WINDOW,
    TRAILING_WINDOW,
    jan_utc,
    entity,
    golden_tables,
    links_of,
    sample_time_kwargs,
)
from tests.support import collect_rows

WEEK_REPORT = "bundesliga_cumulative"
DAY_REPORT = "bundesliga_trailing_24h"
MONDAY = date(2024, 1, 29)

GOLDEN_RESULTS = {
    rankings.hype_leaderboard: [
        (WEEK_REPORT, "people", 1, 2, "Ana One", "Beta FC", 2, 72.58, 22.79),
        (WEEK_REPORT, "teams", 1, 1, "Alpha FC", "Alpha FC", 4, 68.91, 19.3),
        (DAY_REPORT, "people", 1, 2, "Ana One", "Beta FC", 2, 25.08, 22.79),
        (DAY_REPORT, "teams", 1, 1, "Alpha FC", "Alpha FC", 4, 47.66, 19.3),
    ],
    rankings.team_share_of_voice: [
        (report, *team)
        for report in (WEEK_REPORT, DAY_REPORT)
        for team in [
            ("alpha fc", 1, 4, 4, 38, 0.25, 4 / 6, 1),
            ("beta fc", 1, 2, 0, 15, 0.5, 2 / 6, 2),
        ]
    ],
    rankings.top_players_per_team: [
        (report, "beta fc", 2, "Ana One", 22.79, 2, 1, 1.0)
        for report in (WEEK_REPORT, DAY_REPORT)
    ],
    rankings.top_tweets_per_entity: [
        (1, 1, 12, jan_utc("29 08:59:59"), 12, 0),
        (1, 2, 10, jan_utc("28 09:00"), 11, 0),
        (1, 3, 11, jan_utc("28 21:00"), 4, 1),
        (2, 1, 10, jan_utc("28 09:00"), 11, 1),
        (2, 2, 11, jan_utc("28 21:00"), 4, 0),
        *[(entity_id, 1, 12, jan_utc("29 08:59:59"), 12, 0) for entity_id in (3, 4, 5)],
    ],
    trends.daily_rank_movers: [
        ("bundesliga", jan_utc("29 09:00"), 1, 4, 1, None, None),
        ("bundesliga", jan_utc("29 09:00"), 2, 2, 2, None, None),
        ("bundesliga", jan_utc("29 09:00"), 3, 1, 3, None, None),
        ("bundesliga", jan_utc("30 09:00"), 1, 1, 1, 1, 0),
    ],
    trends.match_week_comparison: [
        ("Alpha FC", jan_utc("26 19:30"), 6, 4, 2 / 6, 0, None, 6),
        ("Beta FC", jan_utc("26 19:30"), 1, 1, 0.0, 0, None, 1),
        ("Old Club", jan_utc("26 19:30"), 2, 2, 0.5, 0, None, 2),
    ],
    breakdowns.confidence_weighted_sentiment: [
        (1, 3, 1, 0.5, 0.0, 1.0),
        (2, 2, 2, 0.75, 2 / 3, 0.0),
        *[(entity_id, 1, 1, 0.5, 0.0, 0.0) for entity_id in (3, 4, 5)],
    ],
    counting.engagement_fanout_audit: [
        (1, 4, 3, 38, 27, 11),
        (2, 2, 2, 15, 15, 0),
        *[(entity_id, 1, 1, 12, 12, 0) for entity_id in (3, 4, 5)],
    ],
    counting.late_arrival_impact: [
        (jan_utc("29 09:00"), 9, 0, 0, 9, 1.0),
        (jan_utc("30 09:00"), 1, 1, 1, 1, 0.0),
    ],
    labels.scoring_coverage: [(MONDAY, 10, 9, 1, 0.9, 0, 0)],
    labels.rescored_label_changes: [("positive", "negative", 1, 1.0, 1.0, 0.5)],
    labels.sentiment_label_audit: [
        (MONDAY, "mixed", False, 1, 0.1, 1, 0.75),
        (MONDAY, "negative", True, 1, 0.1, 1, 0.5),
        (MONDAY, "neutral", True, 4, 0.4, 4, 1.75 / 4),
        (MONDAY, "positive", True, 4, 0.4, 3, 2.5 / 3),
    ],
    metrics.half_window_comparison: [
        (1, 2, 2, 1, 1, 0, 1, 0.5),
        (2, 1, 1, 0, 1, 0, 0, -1.0),
        *[(entity_id, 1, 0, 0, 0, 0, 0, 0.0) for entity_id in (3, 4, 5)],
    ],
    lineups.player_team_lookup: [
        ("bundesliga", "ana one", "Beta FC", 2, 2, 2),
        ("bundesliga", "cy three", "Alpha FC", 1, 1, 1),
    ],
    reports.report_audit: [
        (
            report,
            row_count,
            row_count,
            0,
            status,
            f"{report}: {row_count} rows | zero-rows: 0",
        )
        for league, row_count, status in [
            ("bundesliga", 2, "OK"),
            ("champions_league", 0, "WARNING"),
        ]
        for report in (f"{league}_cumulative", f"{league}_trailing_24h")
    ],
    matching.league_tag_audit: [
        ("bundesliga", "2. Bundesliga", True, 1, 1, 0),
        ("bundesliga", "Bundesliga", True, 3, 2, 1),
    ],
    matching.lineup_reconciliation: [
        ("bundesliga", "ana one", 2, "Old Club", "Beta FC", "moved"),
        ("bundesliga", "bo two", 3, "Alpha FC", None, "not_in_lineup"),
        ("bundesliga", "cy three", None, None, "Alpha FC", "no_entity"),
    ],
    breakdowns.tag_metrics: [
        ("2. Bundesliga", 1, 1, 0, 0, 1, 12),
        ("Alpha FC", 1, 1, 0, 0, 1, 12),
        ("Bundesliga", 2, 6, 3, 1, 3, 53),
        ("Old Club", 1, 2, 1, 0, 2, 15),
    ],
    graph.co_mention_pairs: [(1, 2, 3, 4, 3, 0.75)],
    connections.co_mention_components: [
        (1, 1, 2),
        (2, 1, 2),
        (3, 3, 1),
        (4, 4, 1),
        (5, 5, 1),
    ],
}


def collect_query_results(query, spark, source, **kwargs):
    return sorted(
        collect_rows(query(spark, source, **sample_time_kwargs(query), **kwargs))
    )


@pytest.mark.parametrize("query", GOLDEN_RESULTS, ids=lambda query: query.__name__)
def test_query_matches_golden_results(spark, golden_source, query):
    assert collect_query_results(query, spark, golden_source) == GOLDEN_RESULTS[query]


def test_rolling_week_extends_past_last_mention(spark, golden_source):
    daily_values = [
        (3, 3, 1, 1 / 3),
        (2, 5, 2, 0.4),
        *[(0, 5, 2, 0.4)] * 5,
        (0, 2, 1, 0.5),
    ]
    assert collect_query_results(trends.rolling_week_sentiment, spark, golden_source)[
        :8
    ] == [
        (1, MONDAY + timedelta(days=offset), *values)
        for offset, values in enumerate(daily_values, -1)
    ]


def test_weekday_hour_profile_includes_every_hour(spark, golden_source):
    rows = collect_query_results(trends.weekday_hour_profile, spark, golden_source)
    assert len(rows) == 2 * 7 * 24
    assert [row for row in rows if any(row[3:])] == [
        ("bundesliga", 1, 8, 2, 0, 0, 1, 2 / 8),
        ("bundesliga", 1, 9, 1, 1, 0, 1, 1 / 8),
        ("bundesliga", 7, 9, 3, 2, 1, 1, 3 / 8),
        ("bundesliga", 7, 21, 2, 1, 0, 1, 2 / 8),
    ]


def test_large_spike_masks_smaller_spikes_for_exactly_one_week(spark, make_source):
    mentions_by_hour = {"01 00:00": 84, "08 00:00": 5, "08 01:00": 5, "20 00:00": 4}
    times = [
        jan_utc(hour)
        for hour, mentions in mentions_by_hour.items()
        for _ in range(mentions)
    ]
    source = make_source(
        vw_tweets=[
            (tweet_id, time, 0, 0, 0, time) for tweet_id, time in enumerate(times)
        ],
        tweet_about_entities=links_of([[7]] * len(times)),
        twitter_sentiments=[
            (n, n, "negative", 1.0, time) for n, time in enumerate(times)
        ],
    )
    expected_stddev = pytest.approx((25 / 168 - (5 / 168) ** 2) ** 0.5)
    assert collect_query_results(trends.mention_spikes, spark, source) == [
        (7, jan_utc("01 00:00"), 84, 84, 0.0, 0.0),
        (7, jan_utc("08 01:00"), 5, 5, 5 / 168, expected_stddev),
    ]


def test_silent_entities_distinguishes_unscored_from_unmentioned(spark, make_source):
    tables, now = golden_tables(), jan_utc("29 10:00")
    tables["entities"] += [
        entity(n, f"Quiet {n}", tags='["Bundesliga"]') for n in (6, 7)
    ]
    tables["vw_tweets"].append((9, jan_utc("20 12:00"), 0, 0, 0, now))
    tables["tweet_about_entities"] += [(1, 11, 6, now), (2, 9, 7, now), (3, 13, 7, now)]
    tables["twitter_sentiments"] += [(50, 2, None, None, now), (51, 3, None, None, now)]
    assert collect_query_results(
        counting.silent_entities, spark, make_source(**tables)
    ) == [
        ("bundesliga", 6, "Quiet 6", "unscored", None),
        ("bundesliga", 7, "Quiet 7", "unmentioned", jan_utc("20 12:00")),
    ]


def test_game_phase_start_is_inclusive(spark, make_source):
    kickoff = jan_utc("29 08:59:59")
    source = make_source(**golden_tables(), watchlists=[(1, 1, kickoff)] * 2)
    assert collect_query_results(games.game_phase_metrics, spark, source) == [
        (1, 1, kickoff, "live", "Alpha FC", 2, 2, 312, 0.5),
        (1, 1, kickoff, "post_game", "Alpha FC", 0, 0, 0, 0.0),
        (1, 1, kickoff, "pre_game", "Alpha FC", 3, 2, 26, 1 / 3),
    ]


def test_interest_score_uses_rounded_components(spark, golden_source):
    assert collect_query_results(
        metrics.interest_metrics, spark, golden_source, patterns=["%Bundesliga%"]
    ) == [
        (1, 4, 0.25, 38, 12.67, 0.013, 50.0, 25.0, 19.3),
        (2, 2, 0.5, 15, 7.5, 0.007, 50.0, 0.0, 22.79),
        (3, 1, 0.0, 12, 12.0, 0.012, 0.0, 0.0, 15.4),
    ]


def test_reports_sharing_column_expressions_can_be_joined(spark, golden_source):
    week_df, day_df = (
        metrics.hype_scores(spark, golden_source, window, ["%Old Club%"])
        for window in (CUMULATIVE_WINDOW, TRAILING_WINDOW)
    )
    joined_df = week_df.join(day_df, "entity_id").select(
        week_df.hype_score.alias("week"), day_df.hype_score
    )
    assert collect_rows(joined_df) == [(72.58, 25.08)]


def test_apply_lineup_reassigns_team_and_drops_unlisted_player(spark, golden_source):
    assert collect_query_results(
        metrics.apply_lineup, spark, golden_source, league="bundesliga"
    ) == [
        ("Alpha FC", 1, "Alpha FC", "team", 4, 1),
        ("Beta FC", 2, "Ana One", "player", 2, 2),
    ]


def test_duplicate_entities_count_shared_tweet_once(spark, make_source):
    names = {
        1: "Ana One",
        2: "\u00a0ANA ONE ",
        3: "Ána One",
        6: "ana one",
        7: "Mute",
        8: "mute",
    }
    entities = [
        entity(entity_id, name) for entity_id, name in (names | {4: " ", 5: ""}).items()
    ]
    source = make_source(**golden_tables() | {"entities": entities})
    assert collect_query_results(
        duplicates.duplicate_entity_metrics, spark, source
    ) == [
        ("ana one", 1, 3, 2, 6, 3, 1, 3),
        ("mute", 7, 2, 0, 0, 0, 0, 0),
    ]


def test_geo_rollup_distinguishes_null_locations_from_subtotals(spark, make_source):
    places = {
        1: ("DE", "BY", "Au"),
        2: ("DE", "BY", None),
        3: ("DE", "", None),
        5: ("FR", "", ""),
    }
    entities = [
        entity(entity_id, active=entity_id != 5, place=place)
        for entity_id, place in places.items()
    ]
    source = make_source(**golden_tables() | {"entities": entities})
    rollup_df = breakdowns.geo_rollup(
        spark, source, **sample_time_kwargs(breakdowns.geo_rollup)
    )
    assert sorted(collect_rows(rollup_df), key=str) == [
        ("all", None, None, None, 3, 7, 3, 2 / 7),
        ("city", "DE", "", None, 1, 1, 1, 0.0),
        ("city", "DE", "BY", "Au", 1, 4, 3, 0.25),
        ("city", "DE", "BY", None, 1, 2, 2, 0.5),
        ("country", "DE", None, None, 3, 7, 3, 2 / 7),
        ("state", "DE", "", None, 1, 1, 1, 0.0),
        ("state", "DE", "BY", None, 2, 6, 3, 2 / 6),
    ]

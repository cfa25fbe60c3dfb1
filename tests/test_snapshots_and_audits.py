"""Tests for snapshots and lineup and score audits, using synthetic data and hand-computed results."""

import pytest

from terracetalk.plans.lineups import lineup_key_sets
from terracetalk.plans.snapshots import (
    LIVE_METRICS,
    live_post_snapshot,
    watchlist_snapshots,
)
from terracetalk.quality.matching import lineup_filter_losses
from terracetalk.quality.scores import score_cap_audit
from tests.samples import RUN_TIME, TRAILING_WINDOW, jan_utc, golden_tables
from tests.support import collect_rows


def test_lineup_row_without_player_adds_no_team_key(spark, golden_source):
    assert sorted(collect_rows(lineup_key_sets(spark, golden_source))) == [
        ("bundesliga", "player", "ana one", 2),
        ("bundesliga", "player", "cy three", 1),
        ("bundesliga", "team", "alpha fc", 2),
        ("bundesliga", "team", "beta fc", 1),
    ]


def test_lineup_filter_losses_reports_mention_share_of_unlisted_player(
    spark, golden_source
):
    (loss_row,) = lineup_filter_losses(spark, golden_source, TRAILING_WINDOW).collect()
    assert (loss_row.league, loss_row.entity_id, loss_row.total_mentions) == (
        "bundesliga",
        3,
        1,
    )
    assert loss_row.league_share == pytest.approx(1 / 7)


def test_high_volume_team_exceeds_two_score_caps_in_both_reports(spark, make_source):
    posted_at = jan_utc("29 08:00")
    entity_ids = [1] * 600 + [2] * 200
    fact_tables = {
        "vw_tweets": [
            (i, posted_at, 0, 2000 * (entity_id == 1), 0, posted_at)
            for i, entity_id in enumerate(entity_ids)
        ],
        "tweet_about_entities": [
            (i, i, entity_id, posted_at) for i, entity_id in enumerate(entity_ids)
        ],
        "twitter_sentiments": [
            (i, i, "positive", 1.0, posted_at) for i in range(len(entity_ids))
        ],
    }
    audit_df = score_cap_audit(
        spark, make_source(**golden_tables() | fact_tables), RUN_TIME
    )
    expected_per_report = [
        ("engagement", 2, 1, 0.75),
        ("hype_range", 2, 0, 0),
        ("hype_volume", 2, 1, 0.75),
        ("interest_volume", 2, 0, 0),
    ]
    assert sorted(collect_rows(audit_df.drop("report"))) == sorted(
        expected_per_report * 2
    )


def test_live_snapshot_keeps_inactive_and_duplicate_ids(spark, golden_source):
    snapshot_df = live_post_snapshot(spark, golden_source, [4, 5, 99, 1, 4], RUN_TIME)
    assert sorted(
        collect_rows(snapshot_df.select("position", "entity_name", *LIVE_METRICS))
    ) == [
        (position, name, 0, 0, 0, 0)
        for position, name in enumerate(
            ["Cy Three", "Alpha FC", "Beta FC", "Beta FC"], 1
        )
    ]


def test_watchlist_snapshots_include_only_known_entities_per_game(spark, make_source):
    watchlist_rows = [(7, 1), (7, 2), (7, 99), (8, 1), (8, 1), (9, None)]
    source = make_source(
        **golden_tables(), watchlists=[(*row, RUN_TIME) for row in watchlist_rows]
    )
    snapshots_df = watchlist_snapshots(spark, source, RUN_TIME).select(
        "game_id", "entity_name"
    )
    assert sorted(collect_rows(snapshots_df)) == [
        (7, "Alpha FC"),
        (7, "Ana One"),
        *[(8, "Alpha FC")] * 2,
    ]

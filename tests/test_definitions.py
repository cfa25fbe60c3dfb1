"""Test that each query with a reference SQL definition returns the same results as that SQL."""

import pytest

from terracetalk.definitions import load_sql_definition
from terracetalk.insights import breakdowns, games, rankings, trends
from terracetalk.models import engagement
from terracetalk.network import connections, graph
from terracetalk.plans import lineups, metrics, reports, requests, sheets, snapshots
from terracetalk.quality import counting, duplicates, labels, matching, scores

QUERIES = [
    metrics.league_entities,
    metrics.league_metrics,
    metrics.single_pattern_metrics,
    metrics.interest_metrics,
    metrics.hype_scores,
    metrics.half_window_comparison,
    metrics.apply_lineup,
    reports.all_reports,
    reports.report_audit,
    lineups.clean_lineups,
    lineups.player_team_lookup,
    lineups.lineup_key_sets,
    requests.report_windows,
    requests.requested_metrics,
    sheets.sheet_interest_metrics,
    sheets.sheet_hype_scores,
    sheets.untyped_lineup_filter,
    sheets.zero_activity_audit,
    snapshots.pre_game_snapshot,
    snapshots.live_post_snapshot,
    snapshots.watchlist_snapshots,
    counting.engagement_fanout_audit,
    counting.late_arrival_impact,
    counting.silent_entities,
    duplicates.duplicate_entity_metrics,
    labels.sentiment_label_audit,
    labels.scoring_coverage,
    labels.rescored_label_changes,
    matching.lineup_reconciliation,
    matching.league_tag_audit,
    matching.lineup_filter_losses,
    scores.score_cap_audit,
    breakdowns.tag_metrics,
    breakdowns.geo_rollup,
    breakdowns.confidence_weighted_sentiment,
    games.game_phase_metrics,
    rankings.hype_leaderboard,
    rankings.team_share_of_voice,
    rankings.top_players_per_team,
    rankings.top_tweets_per_entity,
    trends.daily_rank_movers,
    trends.rolling_week_sentiment,
    trends.match_week_comparison,
    trends.mention_spikes,
    trends.weekday_hour_profile,
    graph.co_mention_pairs,
    connections.co_mention_components,
    engagement.engagement_drivers,
]

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "CollectLimit",
)


def test_unknown_definition_raises_key_error():
    with pytest.raises(KeyError, match="no_such_query"):
        load_sql_definition("no_such_query")

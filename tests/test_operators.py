"""Test operators against hand-computed or brute-force expected results."""

import random
from datetime import UTC, datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from terracetalk import open_tables
from terracetalk.insights.games import game_phase_metrics
from terracetalk.operators.activity import format_audit_line, summarise_activity
from terracetalk.operators.components import connected_components
from terracetalk.operators.lineups import clean_lineup, reconcile
from terracetalk.operators.near_matches import find_near_matches
from terracetalk.operators.ordering import with_position
from terracetalk.operators.scoring import (
    coerce_metrics,
    score_hype,
    with_hype_score,
    with_interest_metrics,
)
from terracetalk.operators.window_totals import HALF_COUNTS, compute_window_totals
from terracetalk.plans.snapshots import pre_game_snapshot
from terracetalk.schemas import INTEREST_COLUMNS
from terracetalk.sources.literals import create_literal_df
from tests.samples import TRAILING_WINDOW, jan_utc, edge_case_tables
from tests.support import (
    assert_matches_definition,
    reference_connected_components,
    edit_distance,
    collect_rows,
    sql_settings,
)


def long_columns_ddl(*names):
    return ", ".join(f"{name} long" for name in names)


def test_interest_scores(spark):
    cases = {
        (10, 6, 2, 500, 8): (0.4, 500, 62.5, 0.062, 60.0, 20.0, 23.26),
        (0, 0, 0, 0, 0): (0.0, 0, 0.0, 0.0, 0.0, 0.0, 15.0),
        (2000, 2000, 0, 3_000_000, 1500): (
            1.0,
            3_000_000,
            2000.0,
            1.0,
            100.0,
            0.0,
            100.0,
        ),
        (4, 0, 4, 0, 4): (-1.0, 0, 0.0, 0.0, 0.0, 100.0, 0.16),
        (16, 1, 0, 8, 16): (0.062, 8, 0.5, 0.001, 6.25, 0.0, 16.6),
        (80, 1, 0, 107, 40): (0.013, 107, 2.67, 0.003, 1.25, 0.0, 18.48),
    }
    names = (
        "total_mentions",
        "positive_mentions",
        "negative_mentions",
        "total_likes",
        "tweet_count",
    )
    df = create_literal_df(spark, cases, long_columns_ddl(*names)).withColumns(
        {"total_retweets": F.lit(0), "total_replies": F.lit(None).cast("long")}
    )
    assert collect_rows(with_interest_metrics(df).select(*INTEREST_COLUMNS)) == list(
        cases.values()
    )


def test_hype_scores_are_not_clamped(spark):
    cases = {
        (10, 6, 4, 4, 2, 1, 1): 49.15,
        (0, 0, 0, 0, 0, 0, 0): 15.0,
        (500, 500, 0, 500, 0, 0, 0): 100.0,
        (1000, 999, 1, 999, 0, 0, 1): 114.95,
        (35, 1, 34, 0, 34, 1, 0): -12.17,
    }
    df = score_hype(
        create_literal_df(
            spark, cases, long_columns_ddl("total_mentions", *HALF_COUNTS)
        )
    )
    assert [row.hype_score for row in df.collect()] == list(cases.values())


def test_coerce_metrics_changes_only_count_columns(spark):
    schema = "total_likes string, tweet_count int, total_replies double, avg_confidence double"
    df = create_literal_df(
        spark, [("1.5", None, float("nan"), None), ("x", 2, 0.5, 1.0)], schema
    )
    assert collect_rows(coerce_metrics(df)) == [(1.5, 0, 0.0, None), (0.0, 2, 0.5, 1.0)]


def test_hype_score_handles_missing_entity_id_or_total_mentions(spark, golden_source):
    tables = open_tables(spark, golden_source)
    totals = [(1, 4), (77, 100), (None, 9)]
    totals_df = create_literal_df(
        spark, totals, long_columns_ddl("entity_id", "total_mentions")
    )

    def collect_hype_scores(df):
        scored_df = with_hype_score(df, tables, TRAILING_WINDOW)
        return sorted(row.hype_score for row in scored_df.collect())

    assert collect_hype_scores(totals_df) == [0.0, 19.0, 47.66]
    assert collect_hype_scores(totals_df.drop("total_mentions")) == [0.0, 15.0, 22.5]
    assert collect_hype_scores(totals_df.drop("entity_id")) == [0.0, 0.0, 0.0]


def test_window_totals_are_empty_without_windows(spark, golden_source):
    assert compute_window_totals(open_tables(spark, golden_source), []).isEmpty()


def test_reconcile(spark, golden_source):
    lineup_df = clean_lineup(open_tables(spark, golden_source).lineups)
    df = create_literal_df(
        spark,
        [
            ("Ana One", "ana one", "team", "mine"),
            ("ALPHA FC", "Alpha", "Team", "mine"),
            ("Alpha FC", "Unlisted", None, "mine"),
            ("Gamma FC", "Gamma FC", "team", "mine"),
            (None, None, "player", "mine"),
        ],
        "team_name string, entity_name string, entity_type string, league string",
    )
    expected = {
        ("Beta FC", "ana one", "team", "mine"),
        ("ALPHA FC", "Alpha", "Team", "mine"),
    }
    assert set(collect_rows(reconcile(df, lineup_df, "bundesliga"))) == expected
    no_type_df = reconcile(df.drop("entity_type", "league"), lineup_df, "bundesliga")
    assert {name for _, name in collect_rows(no_type_df)} == {
        "ana one",
        "Alpha",
        "Unlisted",
    }
    assert reconcile(df, lineup_df, "champions_league").isEmpty()

    no_name_df = df.drop("entity_name")
    assert reconcile(no_name_df, lineup_df, "bundesliga") is no_name_df
    with pytest.raises(ValueError, match="unknown league"):
        reconcile(df, lineup_df, "Bundesliga")


def test_activity_summary_lines(spark):
    rows = [("many", n, f"T{20 - n}", None, 0) for n in range(11)]
    rows += [("twice", 1, "A", 1, -1), ("twice", 2, "A", 0, 0), ("twice", 3, "B", 0, 1)]
    rows += [("once", 1, "", 0, 0), ("unnamed", 1, None, 0, 0)]
    schema = "sheet string, n int, team_name string, total_likes long, tweet_count long"
    sheets_df = create_literal_df(spark, rows, schema)

    def get_audit_lines(df):
        summary_df = summarise_activity(df, "sheet", ["n"])
        return dict(
            collect_rows(summary_df.select("sheet", format_audit_line("sheet")))
        )

    assert get_audit_lines(sheets_df) == {
        "many": "many: 11 rows | zero-rows: 11 (T20, T19, T18, T17, T16, T15, T14, T13, T12, T11…)",
        "twice": "twice: 3 rows | zero-rows: 2 (A…)",
        "once": "once: 1 rows | zero-rows: 1 ()",
        "unnamed": "unnamed: 1 rows | zero-rows: 1",
    }
    assert (
        get_audit_lines(sheets_df.drop("team_name"))["twice"]
        == "twice: 3 rows | zero-rows: 2"
    )
    assert (
        get_audit_lines(sheets_df.select("sheet", "n"))["twice"]
        == "twice: 3 rows | zero-rows: 0"
    )


def test_positions_are_consecutive_across_range_partitions(spark):
    values = random.Random(1).sample(range(100_000), 5000)
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_position(
            create_literal_df(spark, zip(values), "x long"), [F.desc("x")]
        )
    expected = {
        value: position
        for position, value in enumerate(sorted(values, reverse=True), 1)
    }
    assert dict(collect_rows(numbered_df)) == expected


def test_snapshot_preserves_duplicate_ids_and_defaults_to_current_time(
    spark, golden_source
):
    rows = pre_game_snapshot(spark, golden_source, [1, 5, 99, 5]).toArrow().to_pylist()
    assert sorted((row["position"], row["entity_id"]) for row in rows) == [
        (1, 5),
        (2, 5),
        (3, 1),
    ]
    assert abs(rows[0]["demo_generated_at"] - datetime.now(UTC)) < timedelta(minutes=10)


def test_game_phases_handle_microsecond_kickoff_times(spark, make_source):
    kickoffs = [
        (1, 1, jan_utc("28 08:59:59.999999")),
        (2, 1, jan_utc("28 21:00:00.000001")),
    ]
    source = make_source(**edge_case_tables() | {"watchlists": kickoffs})
    assert_matches_definition(
        game_phase_metrics(spark, source), source, "game_phase_metrics"
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    nodes = random.Random(2).sample(range(-500, 500), 300)
    edges = [*pairwise(nodes[:150]), *((nodes[200], leaf) for leaf in nodes[200:260])]
    edges += [(b, a) for a, b in edges[:20]]
    actual_df = connected_components(
        create_literal_df(spark, zip(nodes), long_columns_ddl("id")),
        create_literal_df(spark, edges, long_columns_ddl("a", "b")),
    )
    assert sorted(collect_rows(actual_df)) == sorted(
        reference_connected_components(nodes, edges)
    )


def test_connected_components_scales_to_100k_node_chain(spark):
    nodes_df = spark.range(100_000)
    actual_df = connected_components(
        nodes_df, nodes_df.filter("id > 0").selectExpr("id", "id - 1")
    )
    assert collect_rows(actual_df.groupBy("component", "size").count()) == [
        (0, 100_000, 100_000)
    ]


@pytest.mark.parametrize("crowded_block", [256, 6])
def test_near_matches_equal_brute_force(spark, crowded_block):
    rng = random.Random(3)

    def generate_name():
        letters = "".join(rng.choices("abé𝄞", k=rng.randrange(7)))
        prefix, suffix = letters[:2], letters[2:]
        return rng.choice(
            [letters, f"sporting club {letters}", f"{prefix} of the {suffix}"]
        )

    probes, candidates = ({generate_name() for _ in range(150)} for _ in range(2))
    matches_df = find_near_matches(
        create_literal_df(spark, zip(probes), "probe string"),
        "probe",
        create_literal_df(spark, zip(candidates), "candidate string"),
        "candidate",
        crowded_block=crowded_block,
    )
    distances = ((a, b, edit_distance(a, b)) for a in probes for b in candidates)
    assert sorted(collect_rows(matches_df)) == sorted(
        pair for pair in distances if pair[2] <= 2
    )

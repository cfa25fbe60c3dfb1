"""Tests inner-product and nearest-neighbour search against brute-force references."""

from unittest import mock

import duckdb
import numpy as np
import pytest

from terracetalk.llm import ball_tree, collision_search, queries
from terracetalk.llm.ball_tree import BranchAndBound, top_inner_products
from terracetalk.llm.collision_search import (
    LshConfig,
    SortedProjections,
    nearest_neighbours,
)
from terracetalk.llm.tiles import Tile, TilingConfig
from tests.llm.corpus import vectors, with_clashing_columns
from tests.support import assert_same_rows, collect_rows, read_source_rows

EDGE_CASE_VECTORS = [
    *[
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [0.0, 0.0]),
        (3, [-0.001, 2.0]),
        (4, [1.0, 0.0]),
    ],
    *[(5, None), (6, [1.0, None]), (7, [float("nan"), 1.0]), (8, [1.0, float("-inf")])],
    *[(None, [1.0, 1.0]), (9, [1.0, 0.0, 0.0]), (10, []), (11, [])],
]


def rank_top_k(score_fn, query_ids, num_vectors, k, sort_sign):
    expected = []
    for query_id in query_ids:
        scores = score_fn(query_id).tolist()
        ranked_ids = sorted(
            set(range(num_vectors)) - {query_id},
            key=lambda vec_id: (sort_sign * scores[vec_id], vec_id),
        )
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return expected


def reference_neighbours(points, query_ids, k):
    def compute_distances(query_id):
        return np.linalg.norm(points - points[query_id], axis=1)

    return rank_top_k(compute_distances, query_ids, len(points), k, 1)


def recall(actual, expected):
    pairs = [
        {(query_id, vec_id) for query_id, _, vec_id, _ in rows}
        for rows in (actual, expected)
    ]
    return len(pairs[0] & pairs[1]) / len(pairs[1])


def create_full_tile(points, query_stride, score_bound):
    ids = np.arange(len(points))
    return Tile(
        ids,
        points,
        ids[::query_stride],
        points[::query_stride],
        np.full(len(ids[::query_stride]), score_bound),
    )


def test_inner_products_match_duckdb_reference(spark, medium_source):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_source}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(queries.INNER_PRODUCT_MATCHES_SQL).to_arrow_table()
    assert_same_rows(queries.inner_product_matches(spark, medium_source), expected)


def test_inner_products_are_exact_across_shards_with_ties_and_duplicates(spark):
    points = np.random.default_rng(1).integers(-3, 4, (600, 4))
    points[::3] = points[0]
    df = vectors(spark, enumerate(points.astype(float)))
    result_df = top_inner_products(
        df,
        df.filter("vec_id % 7 = 0"),
        5,
        scale=1,
        leaf_size=4,
        tiling=TilingConfig(30, 25),
    )
    expected = rank_top_k(
        lambda query_id: points @ points[query_id], range(0, 600, 7), 600, 5, -1
    )
    assert sorted(collect_rows(result_df)) == expected


def test_ball_tree_prunes_and_shared_score_bound_improves_pruning():
    rng = np.random.default_rng(2)
    points = rng.integers(-900, 900, (20, 8)).repeat(100, 0) + rng.integers(
        -9, 9, (2000, 8)
    )

    def count_scored_pairs(score_bound):
        with mock.patch.object(
            BranchAndBound, "_scores", autospec=True, side_effect=BranchAndBound._scores
        ) as scores_spy:
            ball_tree.search_tile(
                create_full_tile(points, 50, score_bound), 5, leaf_size=16
            )
        return sum(
            len(call.args[1]) * len(call.args[2]) for call in scores_spy.call_args_list
        )

    assert (
        count_scored_pairs(10**9)
        < count_scored_pairs(ball_tree.NO_SCORE)
        < 0.25 * 2000 * 40
    )


def test_scores_beyond_double_precision_are_exact():
    points = np.array([[2**30, 1], [2**30, 2], [2**30, 3]])
    _, rows, scores = ball_tree.search_tile(
        create_full_tile(points, 3, ball_tree.NO_SCORE), 5, 1
    )
    assert (rows.tolist(), scores.tolist()) == ([2, 1], [2**60 + 3, 2**60 + 2])


def test_recall_on_sample_embeddings(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    points = np.array(
        [row[1] for row in sorted(read_source_rows(source_dir, "embeddings"))]
    )
    actual = sorted(collect_rows(queries.nearest_vectors(spark, source_dir)))
    expected = reference_neighbours(points, range(0, len(points), 100), 10)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.97
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            np.linalg.norm(points[query_id] - points[vec_id]), rel=1e-14
        )


@pytest.mark.parametrize("scale", [1e-6, 1e6])
def test_recall_across_shards_with_many_duplicates(spark, scale):
    points = np.random.default_rng(3).standard_normal((900, 24)) * scale
    points[::3] = points[0]
    df = vectors(spark, enumerate(points))
    result_df = nearest_neighbours(
        df, df.filter("vec_id % 20 = 0"), 10, tiling=TilingConfig(50, 30)
    )
    assert (
        recall(
            collect_rows(result_df), reference_neighbours(points, range(0, 900, 20), 10)
        )
        >= 0.97
    )


def test_few_vectors_reach_the_collision_threshold():
    points = np.random.default_rng(4).standard_normal((6000, 16))
    index = SortedProjections(points, LshConfig())
    tile = create_full_tile(points, 300, np.inf)
    probes = collision_search.run_probes(tile, np.arange(20), index, 10, LshConfig())
    assert np.mean([~probe.unverified for probe in probes]) < 0.1


@pytest.mark.parametrize(
    ("count", "projections"), [(1, 1), (65, 6), (128, 128), (1000, 300)]
)
def test_collisions_match_brute_force_count_over_step_aligned_ranges(
    count, projections
):
    rng = np.random.default_rng(5)
    points = rng.standard_normal((count, 7))
    index = SortedProjections(points, LshConfig(projections=projections))
    radii = np.array([[0], [0.3], [2], [np.inf]])
    centres = rng.standard_normal((len(radii), projections))
    lows, highs = centres - radii, centres + radii

    projected = index.directions @ points.T
    steps = projected.argsort().argsort() // index.step
    start_step = np.floor(
        (projected < lows[..., None]).sum(axis=2, keepdims=True) / index.step
    )
    stop_step = np.ceil(
        (projected <= highs[..., None]).sum(axis=2, keepdims=True) / index.step
    )
    actual = index.collisions(lows, highs)
    assert (actual == ((start_step <= steps) & (steps < stop_step)).sum(axis=1)).all()
    assert (
        actual
        >= ((lows[..., None] <= projected) & (projected <= highs[..., None])).sum(
            axis=1
        )
    ).all()


def test_handles_edge_case_vectors(spark):
    df = with_clashing_columns(
        vectors(spark, EDGE_CASE_VECTORS), "score", "shard", "query_id"
    )
    queries_df = df.filter("vec_id not in (2, 3, 4) or vec_id is null")
    assert sorted(collect_rows(top_inner_products(df, queries_df, 5))) == [
        *[(1, 1, 4, 65536), (1, 2, 2, 0), (1, 3, 3, -256)],
        *[(10, 1, 11, 0), (11, 1, 10, 0)],
    ]
    assert sorted(collect_rows(nearest_neighbours(df, queries_df, 5))) == [
        (1, 1, 4, 0.0),
        (1, 2, 3, pytest.approx(np.hypot(1.001, 2))),
    ]


@pytest.mark.parametrize("search", [top_inner_products, nearest_neighbours])
def test_handles_empty_input(spark, search):
    assert search(vectors(spark, []), vectors(spark, []), 3).collect() == []

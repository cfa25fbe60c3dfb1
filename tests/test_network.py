"""Test graph algorithms against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from terracetalk import open_tables
from terracetalk.network.communities import co_mention_communities
from terracetalk.network.connections import nearest_team_hops
from terracetalk.network.graph import CoMentionGraph
from terracetalk.network.influence import co_mention_influence, compute_page_rank
from terracetalk.network.similarity import approx_similar_entities
from tests.samples import entity, links_of
from tests.support import collect_rows, run_sql, read_source_rows, sql_settings


def count_co_mentions(source):
    known_ids = {row[0] for row in read_source_rows(source, "entities")}
    tweet_entities = defaultdict(set)
    for _, tweet_id, entity_id, _ in read_source_rows(source, "tweet_about_entities"):
        if tweet_id is not None and entity_id in known_ids:
            tweet_entities[tweet_id].add(entity_id)
    return Counter(
        pair for ids in tweet_entities.values() for pair in combinations(sorted(ids), 2)
    )


def assert_is_page_rank(result_df, source):
    pair_counts = count_co_mentions(source)
    nodes = sorted({node for pair in pair_counts for node in pair})
    index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for (a, b), weight in pair_counts.items():
        weights[index[a], index[b]] = weights[index[b], index[a]] = weight
    system = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    ids, degrees, influence = zip(*sorted(collect_rows(result_df)))
    assert (list(ids), list(degrees)) == (nodes, list((weights > 0).sum(axis=0)))
    np.testing.assert_allclose(
        influence, np.linalg.solve(system, [0.15] * len(nodes)), rtol=1e-3
    )


@pytest.fixture(scope="module")
def wide_source(make_source):
    rng = random.Random(4)
    tweets = [
        rng.sample(range(70), width)
        for width in [45, 20, 20, 9, 7] + [1, 2, 2, 3, 4] * 20
    ]
    tweets += [[1, 1, None, 999, 2], [75, 76], [75, 77]]
    return make_source(
        entities=list(map(entity, range(80))), tweet_about_entities=links_of(tweets)
    )


def test_pair_counts_and_page_rank_include_wide_tweets(spark, wide_source):
    graph = CoMentionGraph(open_tables(spark, wide_source), wide_tweet=5)
    expected = sorted(
        (*pair, count) for pair, count in count_co_mentions(wide_source).items()
    )
    assert sorted(collect_rows(graph.repeated_pairs())) == [
        row for row in expected if row[2] >= 2
    ]
    assert_is_page_rank(compute_page_rank(graph, 1e-3), wide_source)


def test_repeated_pairs_avoids_pair_explosion_on_wide_tweet(spark, make_source):
    entity_ids = list(range(100_000))
    links = links_of([entity_ids, [1, 2], [2, 3, 4]])
    source = make_source(
        entities=list(map(entity, entity_ids)), tweet_about_entities=links
    )
    pairs_df = CoMentionGraph(open_tables(spark, source)).repeated_pairs()
    assert sorted(collect_rows(pairs_df)) == [
        (1, 2, 2),
        (2, 3, 2),
        (2, 4, 2),
        (3, 4, 2),
    ]


def test_similarity_scales_with_pair_count_on_wide_tweet(spark, make_source):
    entity_ids = list(range(1500))
    links = links_of([entity_ids])
    source = make_source(
        entities=list(map(entity, entity_ids)), tweet_about_entities=links
    )
    counts_df = (
        approx_similar_entities(spark, source).groupBy("common_partners").count()
    )
    assert collect_rows(counts_df) == [(1498, 1500 * 1499 // 2)]


def test_influence_matches_reference_page_rank(spark, medium_source):
    assert_is_page_rank(co_mention_influence(spark, medium_source), medium_source)


def test_finds_nearest_team_and_hop_count(spark, make_source):
    entity_types = {9: "team", 4: "team", 30: "Team"}
    chain = [9, 10, 11, 12, 13, 14, 4]
    tweets = [*pairwise(chain), (12, 20), (10, 21), (21, 11), (30, 31)] * 2 + [(4, 32)]
    entities = [
        entity(node, kind=entity_types.get(node))
        for node in [*chain, 20, 21, 30, 31, 32]
    ]
    source = make_source(entities=entities, tweet_about_entities=links_of(tweets))
    actual = {
        node: tuple(rest)
        for node, *rest in collect_rows(nearest_team_hops(spark, source))
    }
    assert actual == {
        **{9: (9, 0), 10: (9, 1), 11: (9, 2), 21: (9, 2)},
        **{4: (4, 0), 14: (4, 1), 13: (4, 2), 12: (4, 3), 20: (4, 4)},
        **dict.fromkeys([30, 31, 32], (None, None)),
    }


@pytest.mark.parametrize(
    ("fixture", "settings"),
    [
        ("awkward_source", {}),
        ("medium_source", {}),
        ("medium_source", {"chunk_size": 4, "wide_tweet": 20}),
        ("wide_source", {"wide_tweet": 5}),
    ],
)
def test_similar_entities_match_brute_force_jaccard(spark, request, fixture, settings):
    source = request.getfixturevalue(fixture)
    adjacency = defaultdict(set)
    for a, b in count_co_mentions(source):
        adjacency[a].add(b)
        adjacency[b].add(a)
    eligible_nodes = sorted(
        node for node, neighbours in adjacency.items() if len(neighbours) >= 5
    )
    overlaps = (
        (a, b, len(adjacency[a] & adjacency[b]), len(adjacency[a] | adjacency[b]))
        for a, b in combinations(eligible_nodes, 2)
    )
    expected = [
        (a, b, both, both / union)
        for a, b, both, union in overlaps
        if 2 * both >= union
    ]
    actual_df = approx_similar_entities(spark, source, **settings)
    assert sorted(collect_rows(actual_df)) == expected


def test_communities_merge_while_modularity_improves(spark, make_source):
    """An n-node ring optimally has about sqrt(n) communities, which takes several merge levels."""
    ring = [[node, (node + 1) % 400] for node in range(400)] * 2
    source = make_source(
        entities=[*map(entity, range(400))], tweet_about_entities=links_of(ring)
    )
    communities_df = (
        co_mention_communities(spark, source).select("community_id").distinct()
    )
    assert 14 <= communities_df.count() <= 28


def test_communities_meet_team_modularity_baseline_and_are_deterministic(
    spark, small_source
):
    edges = {
        pair: count
        for pair, count in count_co_mentions(small_source).items()
        if count >= 2
    }
    degrees = Counter()
    for (a, b), weight in edges.items():
        degrees.update({a: weight, b: weight})

    def modularity(labels):
        volumes = Counter()
        for node, degree in degrees.items():
            volumes[labels[node]] += degree / degrees.total()
        internal_weight = sum(
            weight for (a, b), weight in edges.items() if labels[a] == labels[b]
        )
        return 2 * internal_weight / degrees.total() - sum(
            volume**2 for volume in volumes.values()
        )

    rows = sorted(collect_rows(co_mention_communities(spark, small_source)))
    membership = {node: community_id for node, _, community_id, _ in rows}
    assert {node: degree for node, degree, *_ in rows} == degrees
    for _, _, community_id, size in rows:
        members = [node for node in membership if membership[node] == community_id]
        assert (min(members), len(members)) == (community_id, size)
    team_sql = "SELECT id, coalesce(team_name, id::TEXT) FROM {{described_entities}}"
    assert modularity(membership) >= modularity(
        dict(collect_rows(run_sql(small_source, team_sql)))
    )

    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert sorted(collect_rows(co_mention_communities(spark, small_source))) == rows

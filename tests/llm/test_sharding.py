"""Tests that shards are balanced, co-locate linked documents and have contiguous slot numbers."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from terracetalk.llm.queries import document_shards
from terracetalk.llm.sharding import (
    PropagationConfig,
    ShardBounds,
    assign_shards,
    approve_moves,
    write_shards,
)
from terracetalk.sources.literals import create_literal_df
from tests.llm.corpus import create_documents_df, with_clashing_columns
from tests.support import collect_rows, read_source_rows

FAST_PROPAGATION = PropagationConfig(min_gain=0.02)
PARCEL = st.tuples(
    st.integers(0, 3), st.integers(0, 3), st.integers(0, 40), st.integers(1, 5)
)


def create_graph(spark, sizes, edges):
    return (
        create_literal_df(spark, sizes, "doc_id long, size long"),
        create_literal_df(spark, edges, "doc_id long, linked_id long, weight double"),
    )


def assert_balanced_and_contiguous(rows, num_shards):
    loads, slots = Counter(), defaultdict(list)
    for row in rows:
        loads[row.shard] += row.size
        slots[row.shard].append(row.slot)
    mean_load = loads.total() / num_shards
    max_size = max(row.size for row in rows)
    assert set(loads) <= set(range(num_shards))
    assert all(
        abs(loads[shard] - mean_load) <= 0.01 * mean_load + 2 * max_size
        for shard in range(num_shards)
    )
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )


def test_duplicate_sample_documents_share_a_shard(spark, medium_source):
    texts = {
        row[0]: row[1].encode() for row in read_source_rows(medium_source, "documents")
    }
    rows = document_shards(spark, medium_source).collect()
    assert_balanced_and_contiguous(rows, 24)
    loads = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert np.abs(loads / loads.mean() - 1).max() < 0.03
    assert sorted((*row[:4], row.grown_shard) for row in rows) == [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in sorted(texts.items())
    ]
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_recovers_planted_communities(spark):
    rng = random.Random(1)
    ids = rng.sample(range(10**6), 1200)
    communities = [ids[start : start + 20] for start in range(0, 1200, 20)]
    edges = [
        (*rng.sample(community, 2), 1.0) for community in communities for _ in range(90)
    ]
    edges += [(*rng.sample(ids, 2), 1.0) for _ in range(200)]
    sizes = [(doc_id, rng.randint(1, 20)) for doc_id in ids]
    rows = assign_shards(
        *create_graph(spark, sizes, edges), 6, FAST_PROPAGATION
    ).collect()
    assert_balanced_and_contiguous(rows, 6)
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b, _ in edges) < 0.25 * len(
        edges
    )


def test_small_graph_cut_matches_brute_force_minimum_bisection(spark):
    edges = [(a, b, 1.0) for a, b in combinations(range(12), 2) if a % 2 == b % 2] + [
        (0, 1, 1.0)
    ]

    def count_cut_edges(partition):
        return sum((a in partition) != (b in partition) for a, b, _ in edges)

    rows = assign_shards(
        *create_graph(spark, [(doc_id, 10) for doc_id in range(12)], edges), 2
    ).collect()
    partition = {row.doc_id for row in rows if row.shard == 0}
    assert (len(partition), count_cut_edges(partition)) == (
        6,
        min(map(count_cut_edges, combinations(range(12), 6))),
    )


def test_null_text_size_is_row_overhead_only(spark, tmp_path):
    create_documents_df(spark, [(1, None), (2, "")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = document_shards(spark, str(tmp_path)).collect()
    assert sorted(row[:3] for row in rows) == [(1, 8, 0), (2, 8, 0)]


def test_oversized_component_is_split_independently_of_input_partitioning(spark):
    nodes_df, edges_df = create_graph(
        spark, [(n, 10) for n in range(900)], [(n, 0, 1.0) for n in range(300)]
    )
    rows = sorted(assign_shards(nodes_df, edges_df, 9, FAST_PROPAGATION).collect())
    assert_balanced_and_contiguous(rows, 9)
    assert max(Counter(row.shard for row in rows[:300]).values()) >= 95
    repartitioned_df = assign_shards(
        nodes_df.repartition(3), edges_df.coalesce(1), 9, FAST_PROPAGATION
    )
    assert sorted(repartitioned_df.collect()) == rows


@settings(deadline=None)
@given(st.lists(PARCEL, min_size=1), st.integers(0, 50))
def test_approved_moves_respect_shard_bounds(moves, max_deficit):
    table = pa.table(list(map(list, zip(*moves))), ["shard", "target", "size", "gain"])
    approved, updated_loads = approve_moves(
        table, np.full(4, 100), ShardBounds(90, 110, max_deficit)
    )
    loads = [100] * 4
    for (source, target, size, _), is_approved in zip(moves, approved):
        loads[source] -= size * is_approved
        loads[target] += size * is_approved
    assert updated_loads.tolist() == loads
    assert max(loads) <= 110 and sum(max(90 - load, 0) for load in loads) <= max_deficit


def test_full_shards_can_swap_documents():
    table = pa.table(
        {"shard": [0, 1], "target": [1, 0], "size": [50, 50], "gain": [1, 1]}
    )
    assert approve_moves(table, np.array([100, 100]), ShardBounds(100, 100, 0))[0].all()


def test_handles_edge_case_rows_and_links(spark):
    sizes = [
        (1, 5),
        (1, 5),
        (2, None),
        (3, -4),
        (None, 7),
        (None, 7),
        (4, 10**12),
        (5, 0),
    ]
    edges = [
        (1, 2, 1.0),
        (2, 1, 1.0),
        (3, 3, 1.0),
        (3, 99, 1.0),
        (None, 4, 1.0),
        (4, 5, None),
    ]
    nodes_df, edges = create_graph(spark, sizes, edges)
    nodes_df = with_clashing_columns(nodes_df, "shard", "slot")
    result_df = assign_shards(nodes_df, edges, 3)
    assert result_df.columns == nodes_df.columns
    rows = result_df.collect()
    assert Counter(row[:3] for row in rows) == Counter((*row, "own") for row in sizes)
    assert len({row.shard for row in rows if row.doc_id in (1, 2)}) == 1
    assert len({(row.shard, row.slot) for row in rows if row.shard in range(3)}) == len(
        sizes
    )


def test_handles_empty_input(spark):
    assert assign_shards(*create_graph(spark, [], []), 1).collect() == []


def test_written_shards_are_in_slot_order(spark, tmp_path):
    assignments = [(1, 0, 1), (2, 0, 0), (3, 1, 0)]
    assignments_df = create_literal_df(
        spark, assignments, "doc_id long, shard int, slot long"
    )
    write_shards(
        create_documents_df(spark, [(1, "a"), (2, "b"), (3, None)]),
        assignments_df,
        f"{tmp_path}/out",
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out/shard=0")) == [
        (2, "b", 0),
        (1, "a", 1),
    ]


@pytest.mark.parametrize("ids", ["(1), (NULL)", "(1), (1)"])
def test_write_shards_rejects_null_or_duplicate_ids(spark, tmp_path, ids):
    df = spark.sql(f"SELECT col1 AS doc_id, 0 AS shard, 0L AS slot FROM VALUES {ids}")
    with pytest.raises(ValueError, match="id of its own"):
        write_shards(df, df, str(tmp_path / "shards"))

"""Tests the prefix trie against a brute-force reference. All conversations are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from terracetalk.llm.prefix_trie import (
    ROOT_DIGEST,
    build_prefix_trie,
    with_depth,
    with_ending_digests,
)
from terracetalk.sources.literals import create_literal_df
from tests.llm.corpus import with_clashing_columns

SCHEMA = "conv_id long, turn long, role string, text string"
COLUMNS = (
    *("conv_id", "depth", "parent_conv_id", "n_convs", "n_ends"),
    *("n_children", "n_leaves", "saved_tokens", "ends_sha256"),
)


def reference_trie(sequences: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    totals = {}
    rows = []
    for conv_id, turns in sorted(sequences.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for prefix, ids in sorted(ids_by_prefix.items(), key=lambda node: -len(node[0])):
        child_totals = [totals[child] for child in children[prefix]]
        node_savings = (len(ids) - 1) * len(prefix[-1][1]) if prefix else 0
        totals[prefix] = sum(n for n, _ in child_totals) or 1, node_savings + sum(
            saved for _, saved in child_totals
        )
        children[prefix[:-1]].append(prefix)
        ending_ids = [
            str(conv_id) for conv_id in ids if len(sequences[conv_id]) == len(prefix)
        ]
        parent_conv_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        counts = len(ids), len(ending_ids), len(child_totals), *totals[prefix]
        digest = sha256(",".join(ending_ids).encode()).hexdigest()
        rows.append((ids[0], len(prefix), parent_conv_id, *counts, digest))
    return sorted(rows)


def collect_nodes(trie) -> list[tuple]:
    return sorted(map(tuple, with_ending_digests(trie).select(*COLUMNS).collect()))


def generate_branching_sequences(
    rng: random.Random,
) -> dict[int, list[tuple[str, str]]]:
    turn_pool = [
        (role, text) for role in ("user", "bot") for text in ("hi", "héllo 😀", "")
    ]
    sequences = {0: rng.choices(turn_pool, k=64)}
    for conv_id in rng.sample(range(1, 2000), 200):
        base_sequence = rng.choice(list(sequences.values()))
        prefix = base_sequence[: rng.randint(0, len(base_sequence))]
        sequences[conv_id - 1000] = prefix + rng.choices(
            turn_pool, k=rng.choice([0, 1, 2, 9])
        )
    return sequences


@pytest.mark.parametrize("block_bits", [10, 3])
def test_matches_reference_trie(spark, block_bits):
    rng = random.Random(5)
    sequences = generate_branching_sequences(rng)
    rows = [
        (conv_id, 300 * position - 900, *turn)
        for conv_id, turns in sequences.items()
        for position, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    ids_df = create_literal_df(spark, zip([*sequences, None]), "conv_id long")
    trie = build_prefix_trie(create_literal_df(spark, rows, SCHEMA), ids_df, block_bits)
    assert collect_nodes(trie) == reference_trie(sequences)
    nodes = {row.node: row for row in trie.nodes.collect()}
    assert nodes[ROOT_DIGEST].parent is None
    assert all(
        nodes[row.parent].depth == row.depth - 1 for row in nodes.values() if row.depth
    )
    depths = {conv_id: nodes[node].depth for conv_id, node in trie.endings.collect()}
    assert depths == {conv_id: len(turns) for conv_id, turns in sequences.items()}


def test_handles_edge_case_rows_long_conversations_and_many_duplicates(spark):
    long_text = "wörd " * 300_000
    rows = [
        *[
            (1, 0, "a", "b"),
            (1, None, None, None),
            (1, 0, "a", "b"),
            (None, 0, "no", "id"),
        ],
        *[
            (2, -(2**63), "", ""),
            (2, 2**63 - 1, "ab", ""),
            (3, 5, "", None),
            (3, 6, "", "ab"),
        ],
        *[(4, 0, "u", long_text), (5, 0, "u", long_text), (6, 0, "u", long_text + ".")],
        *((7, turn, "u", "again") for turn in range(1100)),
        *((8, turn, "u", "again") for turn in range(1024)),
        *((conv_id, 0, "u", "again") for conv_id in range(100, 25_100)),
    ]
    sequences = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is not None, row[1] or 0)
    ):
        if conv_id is not None:
            sequences[conv_id].append((role or "", text or ""))
    df = with_clashing_columns(
        create_literal_df(spark, rows, SCHEMA), "depth", "node", "stretch"
    )
    assert collect_nodes(build_prefix_trie(df)) == reference_trie(sequences)


def test_turn_tie_breaking_is_independent_of_row_order(spark):
    tied_turns = [(0, "user", text) for text in "abc"]
    rows = [(1, *turn) for turn in tied_turns] + [
        (2, *turn) for turn in reversed(tied_turns)
    ]
    df = create_literal_df(spark, rows, SCHEMA)
    assert [row.n_convs for row in build_prefix_trie(df).nodes.collect()] == [2] * 4
    text_depths = with_depth(df, "text").select("text", "depth").distinct().collect()
    assert sorted(text_depths) == [("a", 1), ("b", 2), ("c", 3)]


def test_handles_input_without_turns(spark):
    empty_df = create_literal_df(spark, [], SCHEMA)
    assert collect_nodes(build_prefix_trie(empty_df)) == []
    ids_df = spark.range(9, 11).toDF("conv_id")
    assert collect_nodes(build_prefix_trie(empty_df, ids_df)) == reference_trie(
        {9: [], 10: []}
    )


@pytest.mark.parametrize("id_type", ["long", "string"])
def test_hot_node_ids_are_hashed_in_sorted_order_across_ranges(spark, id_type):
    ids = [*range(-3000, 12_000, 7), -(2**63), 2**63 - 1]
    ids_df = create_literal_df(
        spark, [(conv_id,) for conv_id in reversed(ids)], "id long"
    )
    # Every conversation consists of this single synthetic turn.
    turn_exprs = "0 AS turn", "'user' AS role", "'hello' AS text"
    trie = build_prefix_trie(
        ids_df.selectExpr(f"CAST(id AS {id_type}) AS conv_id", *turn_exprs)
    )
    sorted_ids = map(str, sorted(ids, key=int if id_type == "long" else str))
    actual = with_ending_digests(trie).filter("depth = 1").first().ends_sha256
    assert actual == sha256(",".join(sorted_ids).encode()).hexdigest()

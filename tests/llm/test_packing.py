"""Tests that sequence packing places every token exactly once with high utilization."""

import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from terracetalk.llm.packing import (
    pack_best_fit,
    fill_sequences,
    pack_sequences,
    compute_sequence_costs,
)
from terracetalk.llm.queries import (
    load_corpus_codec,
    pack_documents,
    packed_sequences,
    token_digests,
)
from terracetalk.sources.literals import create_literal_df
from tests.llm.corpus import create_documents_df, with_clashing_columns

# The middle sequence length has the lowest cost per token.
COSTS = {4: 6.0, 10: 11.0, 16: 20.0}


def counts(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, n_tokens long")


def check_packing_utilization(rows, token_counts, costs):
    """Validate a packing and return the fraction of sequence capacity it uses."""
    doc_tokens = defaultdict(int)
    sequence_tokens = defaultdict(int)
    lengths = {}
    for row in sorted(rows):
        assert row.token_start == doc_tokens[row.doc_id] == row.piece * max(costs)
        doc_tokens[row.doc_id] += row.n_tokens
    for row in sorted(rows, key=lambda row: row.sequence_offset):
        assert row.sequence_offset == sequence_tokens[row.sequence_id]
        assert row.sequence_length == lengths.setdefault(
            row.sequence_id, row.sequence_length
        )
        sequence_tokens[row.sequence_id] += row.n_tokens
    assert doc_tokens == token_counts
    assert lengths == {
        seq_id: min(n for n in costs if n >= used)
        for seq_id, used in sequence_tokens.items()
    }
    return sum(sequence_tokens.values()) / sum(lengths.values())


def test_bins_open_at_cheapest_length_and_shrink_to_fit():
    bins, offsets, lengths = pack_best_fit([12, 7, 6, 4, 4, 3, 2], COSTS)
    assert bins.tolist() == [0, 1, 2, 0, 2, 1, 3]
    assert offsets.tolist() == [0, 0, 0, 12, 6, 7, 0]
    assert lengths.tolist() == [16, 10, 10, 4]


@settings(deadline=None)
@given(st.lists(st.integers(1, 16)))
def test_best_fit_matches_linear_scan(sizes):
    free_space, expected = [], []
    for size in sizes:
        if all(free < size for free in free_space):
            free_space.append(10 if size <= 10 else 16)
        expected.append(
            min((free, n) for n, free in enumerate(free_space) if free >= size)[1]
        )
        free_space[expected[-1]] -= size
    assert pack_best_fit(sizes, COSTS)[0].tolist() == expected


def test_skewed_lengths_pack_densely_and_deterministically_across_groups(spark):
    rng = random.Random(1)
    costs = compute_sequence_costs()
    token_counts = {
        n: 1 + int(rng.lognormvariate(6, 1.4)) if n % 3 else 300 for n in range(6000)
    }
    df = counts(spark, token_counts.items())
    rows = sorted(pack_sequences(df, costs, group_size=1000).collect())
    assert check_packing_utilization(rows, token_counts, costs) > 0.99
    assert (
        sorted(pack_sequences(df.repartition(3), costs, group_size=1000).collect())
        == rows
    )


def test_handles_edge_case_rows_and_rejects_empty_costs(spark):
    rows = [(1, None), (2, 0), (3, -5), (4, 32), (4, 32), (None, 17)]
    df = with_clashing_columns(counts(spark, rows), "piece", "sequence_id")
    result_df = pack_sequences(df, COSTS).orderBy("doc_id", "piece").drop("sequence_id")
    assert result_df.collect() == [
        *[(None, 0, 0, 16, 16, 0), (None, 1, 16, 1, 4, 0)],
        *[(doc_id, 0, 0, 0, None, None) for doc_id in (1, 2, 3)],
        *[(4, 0, 0, 16, 16, 0), (4, 1, 16, 16, 16, 0)],
    ]
    assert pack_sequences(counts(spark, []), COSTS).collect() == []
    with pytest.raises(ValueError, match="length"):
        pack_sequences(df, {})


def test_distinct_texts_with_same_id_are_each_packed(spark):
    rows = [(doc_id, text) for doc_id in (None, 1) for text in ("one", "two", "two")]
    placements_df = pack_documents(
        create_documents_df(spark, rows), load_corpus_codec()
    ).orderBy("doc_id")
    assert (
        placements_df.select("doc_id", "n_tokens").collect()
        == [(None, 2)] * 2 + [(1, 2)] * 2
    )


def test_filled_sequences_round_trip_every_document(spark):
    token_ids = {
        None: [*range(100, 117)],
        1: [*range(200, 240)],
        2: [7, 8, 9],
        3: [5] * 6,
    }
    rows = [*token_ids.items(), (2, token_ids[2]), (4, []), (5, None)]
    df = create_literal_df(spark, rows, "doc_id long, ids array<int>")
    df = with_clashing_columns(df, "parts", "pieces", "sequence_id")
    placements_df = pack_sequences(
        df.selectExpr("doc_id", "size(ids) AS n_tokens"), COSTS
    )
    restored = defaultdict(dict)
    for sequence in fill_sequences(placements_df, df, pad_id=0).collect():
        end_offset = 0
        for offset, length, doc_id, start in sequence.pieces:
            assert offset == end_offset and start not in restored[doc_id]
            end_offset += length
            restored[doc_id].update(enumerate(sequence.ids[offset:end_offset], start))
        assert sequence.ids[end_offset:] == [0] * (
            sequence.sequence_length - end_offset
        )
    assert restored == {
        doc_id: dict(enumerate(ids)) for doc_id, ids in token_ids.items()
    }
    assert fill_sequences(placements_df.limit(0), df, pad_id=0).collect() == []


def test_sample_documents_pack_with_high_utilization(spark, medium_source):
    token_counts = {
        row.doc_id: row.n_tokens + 1
        for row in token_digests(spark, medium_source).collect()
    }
    rows = packed_sequences(spark, medium_source).collect()
    assert (
        check_packing_utilization(rows, token_counts, compute_sequence_costs()) > 0.99
    )

"""Tests that Golay keys have no false negatives and SimHash groups match an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from terracetalk.llm import golay
from terracetalk.llm.queries import simhash_groups
from terracetalk.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_roots,
    find_near_duplicate_groups,
)
from terracetalk.sources.literals import create_literal_df
from tests.llm.corpus import create_documents_df, generate_text, with_clashing_columns
from tests.support import (
    reference_connected_components,
    collect_rows,
    read_source_rows,
    sql_settings,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 2, min(len(words), 1)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance=3):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return {
        node: root
        for node, root, _ in reference_connected_components(fingerprints, edges)
    }


def test_words_within_two_bits_share_a_codeword():
    words = np.random.default_rng(1).integers(1 << 23, size=300)
    codewords = golay.nearby_codewords(words)
    assert set((codewords != golay.ABSENT).sum(axis=1)) == {1, 6}
    for bit_a, bit_b in combinations(range(24), 2):
        flipped_codewords = golay.nearby_codewords(
            (words ^ 1 << bit_a ^ 1 << bit_b) % (1 << 23)
        )
        matches = (codewords[:, :, None] == flipped_codewords[:, None, :]) & (
            codewords[:, :, None] != golay.ABSENT
        )
        assert matches.any(axis=(1, 2)).all()


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_every_bit_flip_pattern_preserves_a_shared_key(distance):
    flip_masks = [
        sum(1 << bit for bit in bits) for bits in combinations(range(64), distance)
    ]
    fingerprints = np.random.default_rng(distance).integers(
        2**64, size=len(flip_masks), dtype=np.uint64
    )
    row_keys = []
    for variant in (fingerprints, fingerprints ^ np.array(flip_masks, np.uint64)):
        keys, rows = golay.fuzzy_keys(variant.view(np.int64))
        row_keys.append(rows << 40 | keys)
    assert len(set(np.intersect1d(*row_keys, assume_unique=True) >> 40)) == len(
        flip_masks
    )


def test_unrelated_fingerprints_rarely_share_a_key():
    fingerprints = np.random.default_rng(4).integers(
        2**64, size=30_000, dtype=np.uint64
    )
    keys = np.sort(golay.fuzzy_keys(fingerprints.view(np.int64))[0])
    assert len(keys) < 50 * len(fingerprints)
    assert (keys[1:] == keys[:-1]).sum() < 2e-7 * len(fingerprints) ** 2 / 2


@pytest.mark.parametrize(("distance", "bucket_limit"), [(3, 4096), (3, 4), (1, 4096)])
def test_dense_cluster_and_chain_match_reference_components(
    spark, distance, bucket_limit
):
    rng = random.Random(5)

    def flip_random_bits(value, num_bits, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(60):
        chain.append(flip_random_bits(chain[-1], rng.choice([1, 3, 3, 4])))
    cluster = [flip_random_bits(centre, rng.randint(0, 5), 40) for _ in range(300)]
    signed_fingerprints = np.array(chain + cluster, np.uint64).view(np.int64).tolist()
    df = create_literal_df(spark, zip(signed_fingerprints), "fingerprint long")
    with sql_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        actual = dict(find_fingerprint_roots(df, distance, bucket_limit).collect())
    expected = reference_components(
        {value: value for value in signed_fingerprints}, distance
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_sample_documents_match_brute_force(spark, small_source):
    fingerprints = {
        row[0]: reference_fingerprint(row[1])
        for row in read_source_rows(small_source, "documents")
    }
    groups = reference_components(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in sorted(fingerprints.items())
    ]
    assert sorted(collect_rows(simhash_groups(spark, small_source))) == expected
    assert len(set(groups.values())) < len(groups)


def test_handles_edge_case_documents(spark):
    long_text = generate_text(random.Random(6), 70_000)
    rows = [
        *enumerate(
            [
                None,
                "",
                " \t\x0b\r\n",
                "One",
                "oNE\x0c",
                "É a",
                "é a",
                "a\xa0b c d",
                long_text,
            ]
        ),
        *[(9, long_text + " more"), (3, "One"), (None, "one"), (None, "no id at all")],
    ]
    df = with_clashing_columns(create_documents_df(spark, rows), "component_id")
    actual = find_near_duplicate_groups(df).collect()
    groups = [0, 0, 0, 3, 3, 5, 6, 7, 8, 8, 3, 3, None]
    expected = [
        (doc_id, reference_fingerprint(text), group)
        for (doc_id, text), group in zip(rows, groups)
    ]
    assert sorted(((a, b % 2**64, c) for a, b, c in actual), key=str) == sorted(
        expected, key=str
    )

    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        0,
        3,
        5,
        6,
        7,
        8,
        None,
    ]


def test_handles_empty_input_and_rejects_unsupported_max_distance(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="max_distance"):
        find_fingerprint_roots(spark.range(1).toDF("fingerprint"), 4)


def test_original_text_is_used_only_if_current_text_is_derived_from_it(spark):
    rng = random.Random(9)
    body = generate_text(rng, 5000)
    unrelated_texts = [generate_text(rng, 40) for _ in range(2)]
    original = [(1, body), (2, f"{body}\nstub"), (3, body), (None, body)]
    current = [
        (1, body),
        (2, "stub"),
        (3, unrelated_texts[0]),
        (None, unrelated_texts[1]),
        (4, None),
        (5, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, current),
        unabridged=create_documents_df(spark, original),
    )
    assert {row.doc_id for row in deduplicated_df.collect()} == {1, 3, None, 4}

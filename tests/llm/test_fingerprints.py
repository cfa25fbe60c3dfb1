"""Test diffs decoded from fingerprints against diffs computed directly from the paragraphs."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from terracetalk.llm.fingerprints import (
    CELLS,
    changed_paragraphs,
    compare_snapshots,
    compare_versions,
    fingerprint_difference,
    paragraphs_by_digest,
    with_fingerprint,
)
from terracetalk.sources.literals import create_literal_df
from tests.llm.corpus import create_documents_df, generate_text, with_clashing_columns

PARAGRAPHS = [f"paragraph {i}" for i in range(30_000)]
EDGE_CASE_PAIRS = [
    (None, None),
    (None, ""),
    ("", " \n\t\n"),
    (None, "só\x00 ein Absatz 😀"),
    ("a\nb", " b \r\n\n\na"),
    ("a\na\na\nb", "a\nb\nb"),
    ("x\n" * 5000, "x\n" * 4999),
    ("\n".join(PARAGRAPHS), "\n".join([*PARAGRAPHS[:9], "new", *PARAGRAPHS[10:]])),
    ("\n".join(PARAGRAPHS), "\n".join(PARAGRAPHS[::2])),
    ("long " * 600_000, "long " * 600_001),
]


def generate_edited_pairs(num_pairs: int, max_paragraphs: int) -> list[tuple[str, str]]:
    rng, pairs = random.Random(1), []
    for _ in range(num_pairs):
        old = [
            generate_text(rng, rng.randint(1, 8))
            for _ in range(rng.randint(1, max_paragraphs))
        ]
        edit_rate = rng.random() ** 3
        new = [
            generate_text(rng, 5) if rng.random() < edit_rate else line for line in old
        ]
        pairs.append(("\n".join(old), "\n".join(new)))
    return pairs


def assert_valid_diff(diff, old: str | None, new: str | None) -> None:
    texts = [(text or "").encode() for text in (old, new)]
    before, after = (
        Counter(filter(None, map(bytes.strip, t.split(b"\n")))) for t in texts
    )
    assert (
        Counter(map(paragraphs_by_digest(texts[0]).get, diff.removed)) == before - after
    )
    assert (
        Counter(map(paragraphs_by_digest(texts[1]).get, diff.added)) == after - before
    )
    assert (diff.removed, diff.added) == (sorted(diff.removed), sorted(diff.added))
    shared_bytes, total_bytes = (
        sum(map(len, bag.elements())) for bag in (before & after, before + after)
    )
    assert diff.likeness == pytest.approx(
        2 * shared_bytes / total_bytes if total_bytes else 1
    )


def test_decoding_recovers_changed_paragraphs(spark):
    pairs = EDGE_CASE_PAIRS + generate_edited_pairs(400, 80) + EDGE_CASE_PAIRS[:4]
    df = with_clashing_columns(
        create_literal_df(spark, pairs, "text string, new string"), "cells"
    )
    diffs = [row.new for (row,) in df.select(compare_versions("text", "new")).collect()]
    for diff, pair in zip(diffs, pairs, strict=True):
        assert_valid_diff(diff, *pair)
    assert (
        diffs[7].cells == CELLS
    ), "a small edit peels at once, however long the text is"
    assert diffs[8].cells > 15_000
    assert {len(diff.fingerprint) for diff in diffs} == {20 * CELLS}


def test_fingerprint_difference_decodes_small_edits_and_returns_nulls_for_large_edits(
    spark,
):
    texts = [
        PARAGRAPHS[:200],
        PARAGRAPHS[:200],
        [*PARAGRAPHS[:200], "more"],
        PARAGRAPHS[100:300],
    ]
    df = create_documents_df(spark, enumerate([*map("\n".join, texts), None]))
    fingerprints = with_fingerprint(with_clashing_columns(df))
    baseline = F.lit(fingerprints.first().fingerprint)
    unchanged, appended, large_edit, empty = (
        row[0]
        for row in fingerprints.select(
            fingerprint_difference(baseline, "fingerprint")
        ).collect()[1:]
    )
    assert (unchanged.likeness, unchanged.removed, unchanged.added) == (1, [], [])
    assert (appended.removed, appended.added) == (
        [],
        list(paragraphs_by_digest(b"more")),
    )
    assert tuple(large_edit) == tuple(empty) == (None, None, None, CELLS)
    version_fingerprints = df.select(compare_versions("text")["fingerprint"])
    assert (
        version_fingerprints.collect() == fingerprints.select("fingerprint").collect()
    )


def test_compare_snapshots_grows_sketches_until_all_documents_decode(spark):
    pairs = dict(enumerate(EDGE_CASE_PAIRS[:8] + generate_edited_pairs(60, 20)))
    old = [(doc_id, pair[0]) for doc_id, pair in pairs.items()] + [
        (-1, "gone"),
        (None, "no id"),
    ]
    new = [(doc_id, pair[1]) for doc_id, pair in pairs.items()] * 2 + [(-2, "fresh")]
    snapshots = (
        with_clashing_columns(create_documents_df(spark, rows), "old", "new")
        for rows in (old, new)
    )
    diffs = compare_snapshots(*snapshots).collect()
    pairs |= {-1: ("gone", None), -2: (None, "fresh")}
    assert sorted(row.doc_id for row in diffs) == sorted(pairs)
    for row in diffs:
        assert_valid_diff(row, *pairs[row.doc_id])
    assert len({row.cells for row in diffs}) > 1


def test_changed_paragraphs_returns_added_and_removed_text(spark):
    pairs = dict(
        enumerate(
            EDGE_CASE_PAIRS[:8] + EDGE_CASE_PAIRS[9:] + generate_edited_pairs(40, 10)
        )
    )
    old = [(doc_id, pair[0]) for doc_id, pair in pairs.items()] + [
        (-1, "gone"),
        (None, "no id"),
    ]
    new = [(doc_id, pair[1]) for doc_id, pair in pairs.items()] * 2 + [
        (-2, "this"),
        (-2, "that"),
    ]
    snapshots = (
        with_clashing_columns(create_documents_df(spark, rows), "digests")
        for rows in (old, new)
    )
    actual = Counter(map(tuple, changed_paragraphs(*snapshots).collect()))

    expected = Counter([(-1, "removed", "gone")])
    for doc_id, pair in pairs.items():
        versions = ((text or "").split("\n") for text in pair)
        before, after = (
            Counter(filter(None, map(str.strip, lines))) for lines in versions
        )
        expected.update(
            (doc_id, "removed", line) for line in (before - after).elements()
        )
        expected.update((doc_id, "added", line) for line in (after - before).elements())
    assert actual in [
        expected + Counter([(-2, "added", text)]) for text in ("this", "that")
    ]


def test_empty_input_and_invalid_cell_count(spark):
    empty_df = create_documents_df(spark, [])
    assert with_fingerprint(empty_df).collect() == []
    assert compare_snapshots(empty_df, empty_df).collect() == []
    assert changed_paragraphs(empty_df, empty_df).collect() == []
    with pytest.raises(ValueError, match="multiple of 3"):
        with_fingerprint(empty_df, cells=10)

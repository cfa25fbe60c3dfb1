"""Counts derived from the de Bruijn graph, against counting every phrase."""

import random
import re
from collections import Counter
from unittest import mock

import pyarrow.parquet as pq
import pytest

from terracetalk.llm import collocations as mining
from terracetalk.llm import phrase_edges
from terracetalk.llm.collocations import (
    PhraseGraph,
    score_collocations,
    build_phrase_graph,
    top_collocations,
)
from terracetalk.llm.queries import LEADING_COLLOCATIONS_SQL, leading_collocations
from terracetalk.sources.literals import create_literal_df
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, collect_rows, run_sql

SCHEMA = "lang string, text string"


def reference_counts(rows: list[tuple], longest: int) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, longest + 1):
                phrases = zip(*(words[shift:] for shift in range(size)))
                counts.update(
                    ("und" if lang is None else lang, *phrase) for phrase in phrases
                )
    return counts


def reference_collocations(
    rows: list[tuple], longest: int, min_count: int
) -> list[tuple]:
    counts = reference_counts(rows, longest)
    found = []
    candidates = {
        key: a for key, a in counts.items() if len(key) > 2 and a >= min_count
    }
    nested = {
        inner
        for (lang, *words), a in candidates.items()
        for size in range(2, len(words))
        for start in range(len(words) - size + 1)
        if 2 * a >= counts[inner := (lang, *words[start : start + size])]
    }
    totals = Counter()
    for (lang, *words), a in counts.items():
        totals[lang] += a * (len(words) == 1)
    for (lang, *words), a in candidates.items():
        parts = (
            (counts[lang, *words[:k]], counts[lang, *words[k:]])
            for k in range(1, len(words))
        )
        cuts = [(left, right, 10**6 * a * a // (left * right)) for left, right in parts]
        if (lang, *words) not in nested:
            weakest = min(cuts, key=lambda cut: cut[2])
            found.append((lang, " ".join(words), a, *weakest, totals[lang]))
    return sorted(found)


def generate_texts() -> list[tuple]:
    chance = random.Random(3)
    tokens = [
        *"abcdefgABÄä.,\t\n\v",
        "",
        "x y",
        "\x00",
        "New York",
        "in as far as it goes",
    ]
    rows = [
        (chance.choice(["aa", "", "und", None]), " ".join(chance.choices(tokens, k=40)))
        for _ in range(300)
    ]
    odd = [
        (None, None),
        ("aa", ""),
        ("bb", "?! ."),
        ("cc", "la " * 9),
        ("cc", "p q r " * 7),
    ]
    busy = [("dd", f"of the w{number % 150}") for number in range(500)]
    return [
        *rows,
        *odd,
        *busy,
        *[("cc", "just this once more again today. Two words")] * 4,
    ]


@pytest.mark.parametrize(("longest", "busy"), [(2, 5), (3, 0), (3, 40), (4, 1000)])
def test_equals_counting_every_phrase(spark, longest, busy):
    rows = generate_texts()
    table = with_clashing_columns(
        create_literal_df(spark, rows, SCHEMA), "phrase", "words"
    )
    with mock.patch.multiple(phrase_edges, PLANNING_SHARE=0.5, MAX_BUSY_PREFIXES=busy):
        scored = score_collocations(build_phrase_graph(table, longest, min_count=4))
    assert sorted(collect_rows(scored)) == reference_collocations(rows, longest, 4)


def test_a_node_with_a_third_of_all_edges_is_spread(spark):
    rows = [
        ("aa", ". ".join(f"of the w{doc}x{n}" for n in range(40)))
        for doc in range(1000)
    ]
    sizes = Counter()
    for parcel in phrase_edges.build_phrase_batches(
        create_literal_df(spark, rows, SCHEMA), 3
    ).collect():
        sizes[parcel.bucket] += sum(parcel["count"])
    assert sizes.total() == 120_000
    assert max(sizes.values()) < 2 * sizes.total() / phrase_edges.MIN_BUCKETS


def test_unary_paths_are_whole_phrases_with_their_counts(spark):
    rows = [("aa", "a b c d e f g h i j")] * 3 + [
        ("bb", "a b c d e f"),
        ("bb", "x c d e f"),
    ] * 2
    very_long = ("cc", "on and on, " * 300_000)
    with mock.patch.object(mining, "EDGES_PER_ROW", 5):
        graph = build_phrase_graph(
            create_literal_df(spark, [*rows, very_long], SCHEMA), min_count=2
        )
    assert sorted(collect_rows(graph.paths)) == [
        *[("aa", "a b c d e f g", 3), ("aa", "f g h i j", 3)],
        *[("bb", "a b c d", 2), ("bb", "c d e f", 4), ("bb", "x c d", 2)],
        ("cc", "on and on", 300_000),
    ]
    ranked = top_collocations(score_collocations(graph), 2).select(
        "lang", "rank", "phrase"
    )
    assert sorted(collect_rows(ranked)) == [
        *[
            ("aa", 1, "a b c"),
            ("aa", 2, "b c d"),
            ("bb", 1, "c d e"),
            ("bb", 2, "d e f"),
        ],
        ("cc", 1, "on and on"),
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    a = 3 * 10**15
    paths = create_literal_df(
        spark, [("aa", "p q", a)], "lang string, phrase string, count long"
    )
    shorter = create_literal_df(
        spark,
        [("aa", "p", 1, a, False), ("aa", "q", 1, a + 1, False)],
        "lang string, phrase string, words int, count long, is_inner boolean",
    )
    totals = create_literal_df(
        spark, [("aa", 2 * a + 1)], "lang string, total_words long"
    )
    assert (
        score_collocations(PhraseGraph(2, paths, shorter, totals)).first().score
        == 999_999
    )


def test_an_empty_table_has_no_collocations(spark):
    assert (
        score_collocations(
            build_phrase_graph(create_literal_df(spark, [], SCHEMA))
        ).collect()
        == []
    )


def test_leading_collocations_match_their_definition(spark, medium_source):
    documents = pq.read_table(f"{medium_source}/documents.parquet")
    expected = run_sql(medium_source, LEADING_COLLOCATIONS_SQL, documents=documents)
    assert expected.num_rows > 100
    assert_same_rows(leading_collocations(spark, medium_source), expected)

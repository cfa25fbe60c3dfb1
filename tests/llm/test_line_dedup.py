"""Test winnowing-based line deduplication against a brute-force comparison of all line runs."""

import random

import pytest

from terracetalk.llm.line_dedup import RunThreshold, drop_repeated_lines, winnow
from terracetalk.llm.queries import deduplicated_lines
from tests.llm.corpus import create_documents_df, generate_text, with_clashing_columns
from tests.support import collect_rows, read_source_rows


def reference_dedup(rows, shortest):
    """Remove repeated line runs by brute force. Assumes no blank or whitespace-padded lines."""
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        for start in range(len(lines)):
            for stop in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:stop])
                if run in seen and (
                    len(run) >= shortest.lines
                    or len(" ".join(run).split()) >= shortest.words
                ):
                    removed_indices.update(range(start, stop))
                seen.add(run)
        retained_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        result.append((doc_id, "\n".join(retained_lines), len(removed_indices)))
    return result


@pytest.mark.parametrize(
    "shortest", [RunThreshold(1, 9), RunThreshold(3, 9), RunThreshold(6, 14)], ids=str
)
def test_repetitive_texts_match_brute_force(spark, shortest):
    rng = random.Random(shortest.lines)
    line_pool = [
        generate_text(rng, num_words) for num_words in (1, 1, 2, 2, 3, 5, 8, 15)
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randint(1, 14))))
        for doc_id in range(120)
    ]
    actual = drop_repeated_lines(create_documents_df(spark, rows), shortest)
    assert sorted(collect_rows(actual)) == reference_dedup(rows, shortest)


def test_sample_documents_match_brute_force(spark, small_source):
    rows = [row[:2] for row in read_source_rows(small_source, "documents")]
    expected = reference_dedup(rows, RunThreshold())
    assert sorted(collect_rows(deduplicated_lines(spark, small_source))) == expected
    assert 0 < sum(removed > 0 for _, _, removed in expected) < len(rows) / 4


def test_keeps_short_lines_regardless_of_document_frequency(spark):
    code_template = (
        "int f{0}(int x)\n{{\nif (x > {0})\nreturn {0};\nelse\nreturn -{0};\n}}"
    )
    rows = [(doc_id, code_template.format(doc_id)) for doc_id in range(50)]
    actual = drop_repeated_lines(create_documents_df(spark, rows))
    assert sorted(collect_rows(actual)) == [(*row, 0) for row in rows]


def test_winnowing_selects_lines_at_expected_density():
    hashes = random.Random(1).sample(range(10**9), 3000)
    selected = {
        position for _, _, position in winnow(hashes, [1] * 3000, RunThreshold(9, 50))
    }
    assert len(selected) == pytest.approx(3000 * 2 / (9 + 1), rel=0.1)


def test_edge_case_documents(spark):
    passage = generate_text(random.Random(2), 51)
    long_text = "\n".join(map(str, range(40_000)))
    cases = [
        (None, "x\ny\nz", "x\ny\nz", 0),
        (1, None, None, 0),
        (2, "", "", 0),
        (3, "\n\n\n\n", "\n\n\n\n", 0),
        *[(4, f"a\nb\nc\n{passage}", f"a\nb\nc\n{passage}", 0)] * 2,
        (5, "own\n\n a\r\n\nb\t\nc\n\nend", "own\n\n\nend", 4),
        (6, f"a\nb\nnew\n{passage}", "a\nb\nnew", 1),
        (7, "x\ny\nz", "", 3),
        (8, "again\n" * 500, "again\n", 499),
        (9, long_text, long_text, 0),
        (10, f"first\n{long_text}\nlast", "first\nlast", 40_000),
    ]
    df = with_clashing_columns(
        create_documents_df(spark, (case[:2] for case in cases)), "removed_lines"
    )
    actual = drop_repeated_lines(df)
    assert actual.columns == df.columns
    rows = [
        (row.doc_id, row.text, row.removed_lines, row.spans) for row in actual.collect()
    ]
    expected = [(doc_id, text, removed, "own") for doc_id, _, text, removed in cases]
    assert sorted(rows, key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(create_documents_df(spark, [])).collect() == []

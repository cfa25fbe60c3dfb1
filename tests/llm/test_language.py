"""Test the string kernel against explicit n-gram sets, and predictions on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from terracetalk.llm.language import Kernel, train_language_model, with_language
from terracetalk.llm.queries import document_languages
from terracetalk.sources.literals import create_literal_df
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import physical_plan, collect_rows, read_source_rows


def generate_texts_by_language(seed, num_texts, num_words):
    rng = random.Random(seed)
    return [
        (generate_text(rng, num_words, lang), lang)
        for lang in SYLLABLES
        for _ in range(num_texts)
    ]


def train(spark, rows, kernel=Kernel()):
    return train_language_model(
        create_literal_df(spark, rows, "text string, lang string"), kernel
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_texts_by_language(1, 150, 40)
    edge_cases = [
        (None, "aa"),
        ("", "bb"),
        ("123", "digits"),
        ("kalo", None),
        *[rows[0]] * 200,
    ]
    return train(spark, rows + edge_cases, Kernel(landmarks=30, rows_per_language=50))


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    kernel = Kernel(longest_gram=3, slot_bits=22)
    train_rows = generate_texts_by_language(2, 6, 8)
    test_rows = generate_texts_by_language(3, 4, 5)

    def extract_ngrams(text):
        padded = f" {text.lower().replace('.', ' ')} "
        return {
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        }

    def compute_kernel_matrix(rows):
        ngrams = [extract_ngrams(text) for text, _ in rows]
        train_ngrams = [extract_ngrams(text) for text, _ in train_rows]
        return np.array(
            [
                [len(a & b) / (len(a) * len(b)) ** 0.5 for b in train_ngrams]
                for a in ngrams
            ]
        )

    targets = np.array(
        [[lang == name for name in SYLLABLES] for _, lang in train_rows], float
    )
    regularized = compute_kernel_matrix(train_rows) + kernel.ridge * np.eye(
        len(train_rows)
    )
    outputs = compute_kernel_matrix(test_rows) @ np.linalg.solve(regularized, targets)
    actual = train(spark, train_rows, kernel).predict(
        pa.array([text for text, _ in test_rows])
    )
    assert actual.field("name").to_pylist() == [lang for _, lang in test_rows]
    assert actual.field("score").to_pylist() == pytest.approx(
        outputs.max(1).clip(0, 1), abs=1e-3
    )


def test_classifies_short_unseen_texts(model):
    texts, languages = zip(*generate_texts_by_language(4, 100, 3))
    assert model.languages == tuple(SYLLABLES)
    assert model.predict(pa.array(texts)).field("name").to_pylist() == list(languages)


def test_training_ignores_duplicate_and_numeric_rows(spark):
    rows = generate_texts_by_language(7, 10, 20)
    noise_rows = [rows[0]] * 5000 + [(str(number), "bb") for number in range(5000)]
    kernel = Kernel(landmarks=30, rows_per_language=10)
    noisy_model = train(spark, rows + noise_rows, kernel)
    clean_model = train(spark, rows, kernel)
    assert noisy_model.languages == tuple(SYLLABLES)
    np.testing.assert_allclose(
        noisy_model.weights.matrix, clean_model.weights.matrix, atol=1e-4
    )


def test_scales_to_300_languages(spark):
    rng = random.Random(8)
    syllables_by_lang = {
        f"made-up {i}": [
            "".join(rng.choices("abdefgiklmnoprstu", k=3)) for _ in range(12)
        ]
        for i in range(300)
    }

    def sample_text(lang):
        return " ".join(
            "".join(rng.choices(syllables_by_lang[lang], k=2)) for _ in range(30)
        )

    rows = [(sample_text(lang), lang) for lang in syllables_by_lang for _ in range(6)]
    df = with_clashing_columns(
        create_literal_df(spark, rows, "text string, lang string"), "texts"
    )
    actual = train_language_model(df).predict(
        pa.array(map(sample_text, syllables_by_lang), pa.string())
    )
    assert actual.field("name").to_pylist() == list(syllables_by_lang)


def test_max_languages_keeps_most_frequent_languages(spark):
    rows = generate_texts_by_language(9, 5, 20)[3:]
    assert train(spark, rows, Kernel(max_languages=2)).languages == ("bb", "cc")


def test_scores_are_independent_of_batching(model):
    texts = pa.array([text for text, _ in generate_texts_by_language(5, 30, 10)])
    assert model.predict(texts).to_pylist() == [
        model.predict(texts[i : i + 1])[0].as_py() for i in range(len(texts))
    ]


def test_edge_case_documents(spark, model):
    long_text = (
        "kalo " * 3 + "0 " * 2_000_000 + generate_text(random.Random(6), 500, "cc")
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ½ ?!"),
        *[(None, "SCHUBER")] * 2,
        (4, long_text),
        (5, "日本語の文"),
    ]
    df = with_clashing_columns(
        create_documents_df(spark, rows), "lang_pred", "lang_score", "lang"
    )
    actual = with_language(df, model)
    assert actual.columns == df.columns
    languages, scores = zip(*collect_rows(actual.select("lang_pred", "lang_score")))
    assert languages[:6] == ("und", "und", "und", "bb", "bb", "cc")
    assert scores[:3] == (0, 0, 0) and scores[5] > 0.8
    assert languages[6] in SYLLABLES and scores[6] < 0.2
    assert (
        physical_plan(actual.filter("lang_score > 0.5")).count("ArrowEvalPython") == 1
    )
    assert with_language(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("rows", [[], [("kalo", None), (None, "aa")]], ids=len)
def test_predicts_undetermined_without_valid_training_rows(spark, rows):
    assert train(spark, rows).predict(pa.array(["kalo"])).to_pylist() == [
        {"name": "und", "score": 0}
    ]


def test_accuracy_on_held_out_sample_documents(spark, medium_source):
    languages = {row[0]: row[2] for row in read_source_rows(medium_source, "documents")}
    rows = document_languages(spark, medium_source).collect()
    assert len(rows) == len(languages) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )

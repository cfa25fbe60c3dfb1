"""Tests Kneser-Ney models against a reference implementation and toxicity scores on held-out texts."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from terracetalk.llm.examples import deduplicate_examples
from terracetalk.llm.kneser_ney import SmoothingConfig, fit_log_ratios, fit_subsets
from terracetalk.llm.queries import toxicity_scores
from terracetalk.llm.toxicity import FoldConfig, train_toxicity, with_toxicity
from terracetalk.sources.literals import create_literal_df
from tests.llm.corpus import (
    INSULTS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import physical_plan, read_source_rows


def generate_labelled_texts(seed, count):
    rng = random.Random(seed)
    labels = [i % 6 == 0 for i in range(count)]
    languages = rng.choices(["aa", "bb", "cc"], k=count)
    return [
        (generate_text(rng, 80, lang, toxic), toxic)
        for lang, toxic in zip(languages, labels)
    ]


def create_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, toxic int")


def score_texts(spark, model, texts):
    scored_df = with_toxicity(create_documents_df(spark, enumerate(texts)), model)
    return [row.toxicity for row in sorted(scored_df.drop("text").collect())]


@pytest.fixture(scope="module")
def model(spark):
    """Train on examples where a third are near-duplicates of one toxic text, which must not bias the model."""
    examples = generate_labelled_texts(1, 360)
    examples += [(f"{examples[0][0]} {i}", True) for i in range(180)]
    labels = [(doc_id, int(toxic)) for doc_id, (_, toxic) in enumerate(examples)]
    df = create_documents_df(spark, enumerate(text for text, _ in examples))
    df = with_clashing_columns(df, "toxic")
    return train_toxicity(
        df, create_labels_df(spark, [*labels, labels[0], (None, 1), (1, None)])
    )


def test_log_ratios_match_reference_models(spark):
    examples = generate_labelled_texts(2, 240)
    df = create_literal_df(spark, examples, "text string, toxic boolean")
    fitted = fit_log_ratios(df, SmoothingConfig(order=3))

    def extract_trigrams(word):
        return [f"  {word} "[i : i + 3] for i in range(len(word) + 1)]

    occurrences = [
        (word, toxic)
        for text, toxic in examples
        for word in set(text[:-1].lower().split())
    ]
    priors = {
        label: count / len(occurrences)
        for label, count in Counter(t for _, t in occurrences).items()
    }
    gram_counts = Counter(
        (gram, toxic) for word, toxic in occurrences for gram in extract_trigrams(word)
    )

    def compute_weight(gram):
        total = gram_counts[gram, True] + gram_counts[gram, False]
        expected_toxic = total * 3 * priors[True] / (3 * priors[True] + priors[False])
        cells = [
            (gram_counts[gram, True], expected_toxic),
            (gram_counts[gram, False], total - expected_toxic),
        ]
        evidence = sum(
            count * math.log(count / expected_count)
            for count, expected_count in cells
            if count
        )
        return (
            1
            + math.tanh(
                (math.copysign(evidence, gram_counts[gram, True] - expected_toxic) - 5)
                / 2
            )
        ) / 2

    weighted_counts = {True: Counter(), False: Counter()}
    for word, toxic in occurrences:
        word_weight = max(map(compute_weight, extract_trigrams(word)))
        for label, counts in weighted_counts.items():
            for gram in extract_trigrams(word):
                counts[gram] += word_weight * (label == toxic) / priors[label] + (
                    1 - word_weight
                )
    bigram_counts = Counter(gram[1:] for gram in weighted_counts[True])
    continuation_counts = {
        2: bigram_counts,
        1: Counter(gram[1:] for gram in bigram_counts),
    }

    def compute_probability(gram, label):
        if not gram:
            return 1 / (len(continuation_counts[1]) + 1)
        counts = continuation_counts.get(len(gram), weighted_counts[label])
        backoff = compute_probability(gram[1:], label)
        context_counts = [
            count
            for other, count in counts.items()
            if other[:-1] == gram[:-1] and count
        ]
        if not context_counts:
            return backoff
        discounts = sum(min(count, 0.75) for count in context_counts)
        return (max(counts[gram] - 0.75, 0) + discounts * backoff) / sum(context_counts)

    assert sum(
        compute_probability(f" g{c}", True) for c in [*continuation_counts[1], "?"]
    ) == pytest.approx(1)
    words = [*INSULTS, "grobnixes", "gewung", "kalo", "zzz", "жило", "q"]
    expected = [
        sum(
            math.log(compute_probability(gram, True) / compute_probability(gram, False))
            for gram in extract_trigrams(word)
        )
        for word in words
    ]
    assert fitted.lookup.of_words(pa.array(words)).tolist() == pytest.approx(expected)


def test_rare_insult_score_increases_with_training_frequency(spark):
    # Synthetic insults that appear in one, two and three toxic texts, respectively.
    rare_insults = ["blyxom", "fjudge", "hyxcyj"]
    examples = generate_labelled_texts(10, 240)
    for i, insult in enumerate(
        [rare_insults[0], *[rare_insults[1]] * 2, *[rare_insults[2]] * 3]
    ):
        examples[6 * i] = f"{examples[6 * i][0]} {insult}", True
    df = create_documents_df(spark, enumerate(text for text, _ in examples))
    labels_df = create_labels_df(
        spark, [(doc_id, int(toxic)) for doc_id, (_, toxic) in enumerate(examples)]
    )
    texts = ["kalo mine tura" + f" {word}" * 8 for word in ("sipo", *rare_insults)]
    baseline, seen_once, seen_twice, seen_thrice = score_texts(
        spark, train_toxicity(df, labels_df), texts
    )
    assert baseline < seen_once < seen_twice < seen_thrice
    assert baseline < 0.5 <= seen_thrice


def test_predicts_base_rate_when_words_are_unique_to_each_example(spark):
    # Each synthetic text has its own random vocabulary, so its label cannot be learned.
    rng = random.Random(11)
    texts = [
        " ".join(["".join(rng.choices("bcdfghjklm", k=8)) for _ in range(5)] * 10)
        for _ in range(240)
    ]
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(240)]
    )
    scores = score_texts(
        spark,
        train_toxicity(create_documents_df(spark, enumerate(texts)), labels_df),
        [""],
    )
    assert scores == [pytest.approx(1 / 6, abs=0.05)]


def test_jointly_fitted_subsets_match_separate_fits(spark):
    examples = [
        (*example, n % 5 or None)
        for n, example in enumerate(generate_labelled_texts(2, 60))
    ]
    examples.append(("語語 xyzzy", True, None))
    df = create_literal_df(spark, examples, "text string, toxic boolean, part int")
    subset_filter = F.col("part") > 1
    subset_model, single_class_model, full_model = fit_subsets(
        df, [subset_filter, F.col("toxic"), F.lit(True)]
    )

    words = pa.array(
        {word for text, *_ in examples for word in text.lower().strip(".").split()}
    )
    expected = fit_log_ratios(df.filter(subset_filter)).lookup.of_words(words)
    assert subset_model.lookup.of_words(words) == pytest.approx(expected, abs=1e-9)
    assert full_model.lookup.of_words(words) != pytest.approx(expected, abs=0.1)
    assert (
        single_class_model.rows.isEmpty()
        and not single_class_model.lookup.of_words(words).any()
    )


def test_evaluates_only_folds_needed_for_calibration():
    fold_counts = [
        len(FoldConfig(3, 100).judged(num_examples))
        for num_examples in (0, 149, 150, 300, 10**12)
    ]
    assert fold_counts == [3, 3, 2, 1, 1]
    with pytest.raises(ValueError, match="two folds"):
        FoldConfig(1).judged(10)


def test_large_model_retains_every_ngram_and_context(spark):
    # The words are synthetic strings of random characters.
    rng = random.Random(7)
    alphabet = [chr(0x4E00 + i) for i in range(3000)]
    words = ["".join(rng.choices(alphabet, k=20)) for _ in range(7000)]
    examples = [(" ".join(words), True)] * 20 + [("kalo", False)]
    df = create_literal_df(spark, examples, "text string, toxic boolean")
    non_toxic_df = spark.range(500_000).selectExpr(
        "'ka lo mi ne' AS text", "false AS toxic"
    )
    fitted = fit_log_ratios(df.union(non_toxic_df), SmoothingConfig(order=3))
    trigrams = {f"  {word} "[i : i + 3] for word in words for i in range(21)}
    expected = trigrams | {gram[:-1] for gram in trigrams}
    assert len(expected) > 250_000
    assert len(fitted.lookup.keys) >= len(expected)
    assert not expected - set(fitted.rows.toArrow()["gram"].to_pylist())


def test_join_scoring_matches_in_memory_lookup_scoring(spark):
    examples = generate_labelled_texts(8, 90)
    df = create_documents_df(spark, enumerate(text for text, _ in examples))
    labels_df = create_labels_df(
        spark, [(doc_id, int(toxic)) for doc_id, (_, toxic) in enumerate(examples)]
    )
    lookup_model = train_toxicity(df, labels_df)
    join_model = train_toxicity(df, labels_df, few=20)
    assert (
        lookup_model.log_ratios.lookup is not None
        and join_model.log_ratios.lookup is None
    )

    texts = [text for text, _ in generate_labelled_texts(9, 30)]
    texts += [None, "", " 12 ?! ", "😀 語", "grobnixes zarfa zarfa", "kalo" * 5000]
    rows = [*enumerate(texts), (0, texts[0]), *[(None, "grobnix ka")] * 200]
    unseen_df = with_clashing_columns(
        create_documents_df(spark, rows), "toxicity", "ratio", "words"
    )
    scored_dfs = [
        with_toxicity(unseen_df, fitted) for fitted in (lookup_model, join_model)
    ]
    assert scored_dfs[1].columns == unseen_df.columns
    expected, actual = (
        sorted(scored_df.collect(), key=lambda row: str(row[:2]))
        for scored_df in scored_dfs
    )
    assert [row[:-3] + row[-2:] for row in actual] == [
        row[:-3] + row[-2:] for row in expected
    ]
    assert [row.toxicity for row in actual] == pytest.approx(
        [row.toxicity for row in expected]
    )


def test_deduplicate_examples_drops_only_exact_and_near_duplicates(spark):
    rng = random.Random(5)
    footer = generate_text(rng, 60)
    base_text = generate_text(rng, 400)
    unrelated = [
        (f"{text}\n{footer}", toxic) for text, toxic in generate_labelled_texts(6, 300)
    ]
    duplicates = [(f"{base_text} {i % 50}", True) for i in range(150)]
    rows = [*unrelated, *duplicates, (base_text, False), ("", False), ("", False)]
    df = create_literal_df(spark, rows, "text string, toxic boolean")
    retained_counts = Counter(map(tuple, deduplicate_examples(df, "toxic").collect()))
    assert all(
        retained_counts[row] == 1
        for row in [*unrelated, (base_text, False), ("", False)]
    )
    assert 1 <= sum(retained_counts[row] for row in set(duplicates)) <= 2


def test_classifies_unseen_texts_correctly(spark, model):
    texts, labels = zip(*generate_labelled_texts(3, 300))
    assert [score >= 0.5 for score in score_texts(spark, model, texts)] == list(labels)


def test_detects_toxicity_at_end_of_long_text_and_in_unseen_word_forms(spark, model):
    rng = random.Random(4)
    clean_prefix = generate_text(rng, 1000) * 900
    texts = [
        clean_prefix,
        clean_prefix + " GROBNIX!" * 40_000,
        generate_text(rng, 50) + " zarfwits" * 6,
    ]
    assert [score >= 0.5 for score in score_texts(spark, model, texts)] == [
        False,
        True,
        True,
    ]


def test_handles_edge_case_documents(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, " 12 \x00 ?! "),
        (None, "kalo"),
        (4, "😀 語"),
        (4, "😀 語"),
    ]
    df = with_clashing_columns(create_documents_df(spark, rows), "toxicity")
    scored_df = with_toxicity(df, model)
    assert scored_df.columns == df.columns
    assert [(*row[:2], 0 <= row.toxicity < 0.5) for row in scored_df.collect()] == [
        (*row, True) for row in rows
    ]
    assert (
        physical_plan(scored_df.filter("toxicity < 0.5")).count("ArrowEvalPython") == 1
    )
    assert score_texts(spark, model, []) == []


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 0)], [(0, 0), (1, 0), (2, 1)]], ids=len
)
def test_insufficient_training_data_flags_nothing_as_toxic(spark, labels):
    texts = ["kalo mine", None, "tura sipo"]
    fitted = train_toxicity(
        create_documents_df(spark, enumerate(texts)), create_labels_df(spark, labels)
    )
    assert all(0 <= score < 0.5 for score in score_texts(spark, fitted, texts))


def test_recall_and_false_positive_rate_on_held_out_documents(spark, medium_source):
    labels = {
        doc_id: toxic for doc_id, _, toxic in read_source_rows(medium_source, "labels")
    }
    rows = toxicity_scores(spark, medium_source).collect()
    assert len(rows) == len(read_source_rows(medium_source, "documents"))
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 1] <= 0.03 * confusion_matrix[0, 0]


def test_classifies_held_out_documents_with_small_training_set(spark, small_source):
    labels = {
        doc_id: toxic for doc_id, _, toxic in read_source_rows(small_source, "labels")
    }
    rows = toxicity_scores(spark, small_source).filter("held_out").collect()
    outcomes = {
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    }
    assert outcomes == {(0, 0), (1, 1)}

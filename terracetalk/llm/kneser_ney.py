"""Kneser-Ney character language models for toxic and ordinary text, trained with Spark.

Both are interpolated character n-gram models (Kneser and Ney, 1995; Chen and Goodman, 1998), so
they generalise to new variants of known insults. Their lower orders share one set of continuation
counts. At the highest order, each word's class counts are shrunk towards its pooled counts, with
less shrinkage the stronger the evidence that one of its n-grams is associated with toxic texts.
A rare insult therefore contributes from its first example, while incidental words in a toxic text
carry little weight.

N-gram tables grow with the training data and are materialised without pruning. A table is copied
to every task if its row count is small enough. Otherwise it is joined to the distinct words, which
gives the same results.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.llm.batches import (
    code_points,
    find_sorted,
    lower_letters,
    map_texts,
    sanitize_text,
    text_slices,
)
from terracetalk.operators.joins import skew_aware_join
from terracetalk.operators.ordering import top_n_per_group
from terracetalk.sources.literals import create_literal_df
from terracetalk.storage.scratch import store

# Maximum entries in a table copied to every task. Each takes 8 bytes, plus 8 per model pair.
MAX_LOOKUP_ENTRIES = 1_000_000
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SmoothingConfig:
    """Hyperparameters of the n-gram models.

    An n-gram's evidence is the G-test statistic for being more than ``lift`` times as frequent in
    toxic texts, negated if it falls below that. Its weight is a logistic function of the evidence
    and equals 0.5 at ``half_evidence``. A word's class counts use its maximum n-gram weight.
    """

    order: int = 6
    discount: float = 0.75
    lift: float = 3.0
    half_evidence: float = 10.0


@dataclass(frozen=True)
class NgramLookup:
    """An in-memory copy of an :class:`NgramTable` that is sent to each task.

    ``keys`` holds sorted hashes. ``values`` has an extra trailing zero for missing keys.
    """

    order: int
    keys: np.ndarray
    values: np.ndarray

    def places(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``values`` and the word index for each n-gram of ``words``."""
        windows, valid_indices, word_indices = ngram_windows(words, self.order)
        keys, inverse = np.unique(
            _hash_rows(windows)[valid_indices], return_inverse=True
        )
        positions = find_sorted(self.keys, keys)[inverse]
        unseen = positions == len(self.keys)
        positions[unseen] = find_sorted(
            self.keys, _hash_rows(windows[valid_indices[unseen], :-1])
        )
        return positions, word_indices

    def of_words(self, words: pa.Array) -> np.ndarray:
        positions, word_indices = self.places(words)
        return np.bincount(word_indices, self.values[positions], len(words))


@dataclass(frozen=True)
class NgramTable:
    """Materialised ``gram`` and ``value`` rows, with a ``lookup`` if there are at most ``few``.

    A missing n-gram falls back to the value of its context, or to zero if that is missing too.
    """

    order: int
    rows: DataFrame
    few: int
    lookup: NgramLookup | None


@dataclass(frozen=True)
class _Pair:
    """Column names for one pair of toxic and ordinary models."""

    toxic: str
    ordinary: str
    pooled: str
    backoff: str
    value: str

    @classmethod
    def numbered(cls, index: int) -> "_Pair":
        return cls(*(f"{field.name}_{index}" for field in fields(cls)))

    @property
    def classes(self) -> tuple[str, str]:
        return self.toxic, self.ordinary


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenise texts into lower-case runs of letters.

    Return the vocabulary, and the word index and text index of each token.
    """
    normalised = [
        lower_letters(text).tobytes().decode("utf-32-le") for text in texts.to_pylist()
    ]
    tokens = pc.ascii_split_whitespace(pa.array(normalised, pa.string()))
    encoded = tokens.flatten().dictionary_encode()
    non_empty = pc.binary_length(tokens.flatten()).to_numpy() > 0
    text_indices = tokens.value_parent_indices().to_numpy()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy()[non_empty],
        text_indices[non_empty],
    )


def ngram_windows(
    words: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build sliding windows over the padded words.

    Return all windows, the indices of the valid ones (those ending at a letter or the end of a
    word), and the word index of each valid window.
    """
    padding = " " * (order - 1)
    padded = code_points(padding + padding.join(words.to_pylist()) + " ")
    word_indices = np.repeat(
        np.arange(len(words)), pc.utf8_length(words).to_numpy() + 1
    )
    return (
        sliding_window_view(padded, order),
        np.arange(len(word_indices)) + word_indices * (order - 2),
        word_indices,
    )


def fit_log_ratios(
    examples: DataFrame,
    smoothing: SmoothingConfig = SmoothingConfig(),
    max_lookup_entries: int = MAX_LOOKUP_ENTRIES,
) -> NgramTable:
    """Fit toxic-to-ordinary log probability ratios per n-gram, and per context for unseen n-grams.

    ``examples`` needs a ``text`` column and a boolean ``toxic`` column. All rows are used, and each
    word is counted once per text.
    """
    return fit_subsets(examples, [F.lit(True)], smoothing, max_lookup_entries)[0]


def fit_subsets(
    examples: DataFrame,
    subsets: Sequence[Column],
    smoothing: SmoothingConfig = SmoothingConfig(),
    max_lookup_entries: int = MAX_LOOKUP_ENTRIES,
) -> list[NgramTable]:
    """Fit log ratios as in :func:`fit_log_ratios` for a few filtered subsets at once.

    Each subset has its own columns in shared tables, so it adds no jobs or shuffles. Its words
    score as if it had been fitted separately. A subset missing either class gets an empty table.
    """
    if smoothing.order < 2 or not 0 < smoothing.discount < 1:
        raise ValueError(
            "the order must be at least 2, and the discount between 0 and 1"
        )
    order, is_toxic = smoothing.order, F.col("toxic")
    requested_pairs = list(map(_Pair.numbered, range(len(subsets))))
    class_filters = {}
    for pair, subset in zip(requested_pairs, subsets):
        class_filters |= {
            pair.toxic: subset & is_toxic,
            pair.ordinary: subset & ~is_toxic,
        }
    vocabulary = _build_vocabulary(examples, class_filters)
    totals = vocabulary.agg(*_sum_columns(class_filters)).first()
    pairs = [
        pair for pair in requested_pairs if totals[pair.toxic] and totals[pair.ordinary]
    ]
    tables = dict.fromkeys(
        requested_pairs, _empty_table(examples.sparkSession, order, max_lookup_entries)
    )
    if not pairs:
        return list(tables.values())
    priors = {
        name: totals[name] / (totals[pair.toxic] + totals[pair.ordinary])
        for pair in pairs
        for name in pair.classes
    }

    ngrams = store(_aggregate_ngram_counts(vocabulary, list(priors), order))
    weights = store(
        ngrams.select("gram", *(_ngram_weight(p, priors, smoothing) for p in pairs))
    )
    weighted = _weight_word_counts(
        vocabulary, weights, pairs, order, max_lookup_entries
    )
    counts = _class_counts(
        ngrams,
        store(_aggregate_ngram_counts(weighted, list(priors), order)),
        pairs,
        priors,
    )
    counts = store(_with_backoff(counts, ngrams, pairs, smoothing))
    ratios = store(_compute_log_ratios(counts, pairs, smoothing))
    lookups = _collect_lookups(ratios, order, max_lookup_entries)
    for pair in pairs:
        pair_ratios = ratios.select("gram", F.col(pair.value).alias("value"))
        tables[pair] = NgramTable(
            order, pair_ratios, max_lookup_entries, lookups.get(pair.value)
        )
    return list(tables.values())


def with_log_ratio(df: DataFrame, ratios: NgramTable, output_col: str) -> DataFrame:
    """Set ``output_col`` to each ``text``'s log likelihood ``ratio`` and word count (``words``)."""
    if ratios.lookup is not None:
        scores = partial(_score_with_lookup, ratios.lookup)
        return df.withColumn(
            output_col, map_texts(scores, "struct<ratio: double, words: long>")
        )
    digest = F.unhex(F.sha2(sanitize_text(), 256)).alias("digest")
    scores = _score_with_join(df.select(digest, sanitize_text().alias("text")), ratios)
    joined = skew_aware_join(
        df.select(digest, F.struct("*").alias("row")), scores, "digest"
    )
    row = F.col("row").withField(output_col, F.struct("ratio", "words"))
    return joined.select(row.alias("row")).select("row.*")


def _empty_table(
    spark: SparkSession, order: int, max_lookup_entries: int
) -> NgramTable:
    empty_df = create_literal_df(spark, [], "gram string, value double")
    return NgramTable(
        order,
        empty_df,
        max_lookup_entries,
        NgramLookup(order, np.empty(0, np.uint64), np.zeros(1)),
    )


def _collect_lookups(
    df: DataFrame, order: int, max_lookup_entries: int
) -> dict[str, NgramLookup]:
    """Collect a lookup for each column other than ``gram``, all sharing one key array.

    Return an empty dict if ``df`` has more than ``max_lookup_entries`` rows.
    """
    if df.count() > max_lookup_entries:
        return {}
    table = df.toArrow()
    hashes = _hash_strings(table["gram"].to_pylist())
    sort_indices = np.argsort(hashes)
    keys = hashes[sort_indices]
    return {
        name: NgramLookup(
            order, keys, np.append(table[name].to_numpy()[sort_indices], 0)
        )
        for name in df.drop("gram").columns
    }


def _score_with_lookup(lookup: NgramLookup, texts: pa.Array) -> pa.Array:
    vocabulary, word_indices, text_indices = split_words(texts)
    totals = _sum_by_text(
        lookup.of_words(vocabulary)[word_indices], text_indices, len(texts)
    )
    return pa.StructArray.from_arrays(totals, ["ratio", "words"])


def _sum_by_text(
    ratios: np.ndarray, text_indices: np.ndarray, texts: int
) -> list[np.ndarray]:
    return [
        np.bincount(text_indices, ratios, texts).astype(float),
        np.bincount(text_indices, minlength=texts),
    ]


def _score_with_join(texts: DataFrame, ratios: NgramTable) -> DataFrame:
    """Compute ``ratio`` and ``words`` for each ``digest``, scoring each distinct word once.

    At most ``ratios.few`` words can have a relative frequency of ``1 / ratios.few`` or more. These
    common words are summed within each task, so only occurrences of the rest are shuffled.
    """
    vocabulary = _build_vocabulary(texts, {"uses": F.lit(True)})
    fallbacks = ratios.rows.select(
        F.col("gram").alias("context"), F.col("value").alias("unseen")
    )
    # All words start with the same blank context, which would skew the join. Known n-grams need no
    # fallback, so they use the word ID as the join key instead.
    join_key = F.when(F.col("value").isNull(), _ngram_context()).otherwise(
        F.col("word_id").cast("string")
    )
    word_ratios = (
        _explode_word_ngrams(vocabulary, ratios.order)
        .join(ratios.rows, "gram", "left")
        .select("word_id", "value", join_key.alias("context"))
        .join(fallbacks, "context", "left")
        .groupBy("word_id")
        .agg(F.sum(F.coalesce("value", "unseen")).alias("ratio"))
    )
    scored = store(vocabulary.join(word_ratios, "word_id", "left").fillna(0, "ratio"))
    (total_uses,) = scored.agg(F.zeroifnull(F.sum("uses"))).first()
    common = (
        scored.filter(F.col("uses") * ratios.few >= total_uses)
        .select("word", "ratio")
        .toArrow()
    )

    schema = "struct<ratio: double, words: long, rare: array<string>>"
    partial_scores = texts.select(
        "digest", map_texts(partial(_score_common_words, common), schema).alias("part")
    )
    partial_scores = store(
        top_n_per_group(partial_scores, ["digest"], ["digest"], 1).select(
            "digest", "part.*"
        )
    )
    rare_scores = partial_scores.select("digest", F.explode("rare").alias("word")).join(
        scored, "word"
    )
    return (
        partial_scores.drop("rare")
        .unionByName(rare_scores.select("digest", "ratio"), allowMissingColumns=True)
        .groupBy("digest")
        .agg(F.sum("ratio").alias("ratio"), F.sum("words").alias("words"))
    )


def _score_common_words(common: pa.Table, texts: pa.Array) -> pa.Array:
    vocabulary, word_indices, text_indices = split_words(texts)
    ratios = common["ratio"].take(pc.index_in(vocabulary, common["word"]))
    totals = _sum_by_text(
        ratios.fill_null(0).to_numpy()[word_indices], text_indices, len(texts)
    )
    is_rare = ratios.is_null().to_numpy()[word_indices]
    offsets = np.searchsorted(text_indices[is_rare], np.arange(len(texts) + 1))
    rare_words = pa.ListArray.from_arrays(
        offsets, vocabulary.take(word_indices[is_rare])
    )
    return pa.StructArray.from_arrays([*totals, rare_words], ["ratio", "words", "rare"])


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes += column
        hashes *= _HASH_FACTOR
    return hashes


def _hash_strings(strings: list[str]) -> np.ndarray:
    """Hash strings with :func:`_hash_rows`. Left-padding with zeros does not change the hash."""
    width = max(map(len, strings), default=1)
    padded = code_points("".join(string.rjust(width, "\0") for string in strings))
    return _hash_rows(padded.reshape(-1, width))


def _sum_columns(names: Iterable[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _schema_ddl(names: Iterable[str], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


def _build_vocabulary(texts: DataFrame, filters: dict[str, Column]) -> DataFrame:
    """Return each distinct ``word`` with a ``word_id`` and its document frequency per filter."""
    flags = (
        F.coalesce(condition, F.lit(False)).alias(name)
        for name, condition in filters.items()
    )
    schema = f"word string, {_schema_ddl(filters, 'long')}"
    by_word = (
        texts.select("text", *flags).mapInArrow(_count_words, schema).groupBy("word")
    )
    return store(
        by_word.agg(*_sum_columns(filters)).withColumn(
            "word_id", F.monotonically_increasing_id()
        )
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, *flag_cols = batch.column_names
        for row_slice in text_slices(batch["text"]):
            vocabulary, word_indices, text_indices = split_words(
                batch["text"][row_slice]
            )
            keys = np.sort(text_indices * len(vocabulary) + word_indices)
            text_indices, word_indices = np.divmod(
                keys[np.diff(keys, prepend=-1) > 0], len(vocabulary)
            )
            masks = (
                batch[name][row_slice].to_numpy(zero_copy_only=False)[text_indices]
                for name in flag_cols
            )
            counts = [
                np.bincount(word_indices[mask], minlength=len(vocabulary))
                for mask in masks
            ]
            yield pa.record_batch([vocabulary, *counts], ["word", *flag_cols]).filter(
                sum(counts) > 0
            )


def _windows_to_strings(windows: np.ndarray) -> pa.Array:
    return pa.array(windows.ravel().view(f"<U{windows.shape[1]}").tolist(), pa.string())


def _explode_word_ngrams(vocabulary: DataFrame, order: int) -> DataFrame:
    """Return one row for each ``gram`` of each ``word_id``."""

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows, valid_indices, word_indices = ngram_windows(batch["word"], order)
            columns = [
                batch["word_id"].take(word_indices),
                _windows_to_strings(windows[valid_indices]),
            ]
            yield pa.record_batch(columns, ["word_id", "gram"])

    return vocabulary.select("word_id", "word").mapInArrow(
        extract_ngrams, "word_id long, gram string"
    )


def _aggregate_ngram_counts(
    vocabulary: DataFrame, count_cols: list[str], order: int
) -> DataFrame:
    """Sum the word counts in ``count_cols`` by ``gram``."""
    count_ngrams = partial(_count_ngrams, order=order)
    schema = f"gram string, {_schema_ddl(count_cols, 'double')}"
    ngrams = vocabulary.select("word", *count_cols).mapInArrow(count_ngrams, schema)
    return ngrams.groupBy("gram").agg(*_sum_columns(count_cols))


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, *count_cols = batch.column_names
        windows, valid_indices, word_indices = ngram_windows(batch["word"], order)
        keys = _hash_rows(windows)[valid_indices]
        _, first_indices, inverse = np.unique(
            keys, return_index=True, return_inverse=True
        )
        counts = [
            np.bincount(inverse, batch[name].to_numpy()[word_indices])
            for name in count_cols
        ]
        yield pa.record_batch(
            [_windows_to_strings(windows[valid_indices[first_indices]]), *counts],
            ["gram", *count_cols],
        )


def _weight_word_counts(
    vocabulary: DataFrame,
    weights: DataFrame,
    pairs: list[_Pair],
    order: int,
    max_lookup_entries: int,
) -> DataFrame:
    """Multiply each word's class counts by its maximum n-gram weight."""
    weight_cols = [pair.value for pair in pairs]
    lookups = _collect_lookups(weights, order, max_lookup_entries)

    def compute_max_weights(words: pa.Array) -> pa.Array:
        positions, word_indices = lookups[weight_cols[0]].places(words)
        offsets = np.flatnonzero(np.diff(word_indices, prepend=-1))
        maxima = [
            np.maximum.reduceat(lookups[name].values[positions], offsets)
            for name in weight_cols
        ]
        return pa.StructArray.from_arrays(maxima, weight_cols)

    if lookups:
        weight = F.arrow_udf(compute_max_weights, _schema_ddl(weight_cols, "double"))
        words = vocabulary.withColumn("weight", weight("word"))
    else:
        by_word = (
            _explode_word_ngrams(vocabulary, order)
            .join(weights, "gram")
            .groupBy("word_id")
        )
        weight = F.struct(*(F.max(name).alias(name) for name in weight_cols))
        words = vocabulary.join(by_word.agg(weight.alias("weight")), "word_id")
    counts = (
        (F.col(c) * F.col("weight")[p.value]).alias(c) for p in pairs for c in p.classes
    )
    # Materialise the result so that no task needs two Python workers at once.
    return store(words.select("word", *counts))


def _ngram_weight(
    pair: _Pair, priors: dict[str, float], smoothing: SmoothingConfig
) -> Column:
    odds = smoothing.lift * priors[pair.toxic] / priors[pair.ordinary]
    total = F.col(pair.toxic) + F.col(pair.ordinary)
    expected = {
        pair.toxic: total * odds / (1 + odds),
        pair.ordinary: total / (1 + odds),
    }
    terms = (
        F.col(name) * F.log(F.try_divide(name, count))
        for name, count in expected.items()
    )
    signed_g = (
        F.signum(F.col(pair.toxic) - expected[pair.toxic])
        * 2
        * sum(map(F.zeroifnull, terms))
    )
    # Divide by 2 because the G statistic is twice a log likelihood ratio.
    return (1 / (1 + F.exp((smoothing.half_evidence - signed_g) / 2))).alias(pair.value)


def _ngram_context() -> Column:
    return F.left("gram", F.length("gram") - 1)


def _explode_suffixes(lengths: range) -> Column:
    return F.explode(F.array(*(F.right("gram", F.lit(length)) for length in lengths)))


def _class_counts(
    ngrams: DataFrame,
    weighted_counts: DataFrame,
    pairs: list[_Pair],
    priors: dict[str, float],
) -> DataFrame:
    """Compute each model's n-gram counts, rescaled to the size of the whole corpus."""
    pooled = (
        (F.col(pair.toxic) + F.col(pair.ordinary)).alias(pair.pooled) for pair in pairs
    )
    counts = []
    for pair in pairs:
        shared = F.greatest(
            F.col(pair.pooled) - F.col(pair.toxic) - F.col(pair.ordinary), F.lit(0)
        )
        counts += (
            (shared + F.col(name) / priors[name]).alias(name) for name in pair.classes
        )
    joined = ngrams.select("gram", *pooled).join(weighted_counts, "gram")
    return joined.select("gram", _ngram_context().alias("context"), *counts)


def _continuation_counts(
    ngrams: DataFrame, pairs: list[_Pair], order: int
) -> DataFrame:
    """Count the distinct characters that precede each lower-order ``gram``, per model pair."""
    backoff_cols = [pair.backoff for pair in pairs]
    seen = (
        (F.col(pair.toxic) + F.col(pair.ordinary) > 0).alias(pair.backoff)
        for pair in pairs
    )
    return (
        ngrams.select(_explode_suffixes(range(2, order + 1)).alias("longer"), *seen)
        .groupBy("longer")
        .agg(*(F.max(name).alias(name) for name in backoff_cols))
        .groupBy(F.substring("longer", 2, order).alias("gram"))
        .agg(*(F.count_if(name).alias(name) for name in backoff_cols))
        .withColumn("context", _ngram_context())
    )


def _with_backoff(
    counts: DataFrame, ngrams: DataFrame, pairs: list[_Pair], smoothing: SmoothingConfig
) -> DataFrame:
    """Add each n-gram's backoff probability from the lower orders shared by a model pair.

    Each order is joined to the next lower one, which limits rows per join key to the alphabet size.
    """
    order = smoothing.order
    discount = smoothing.discount
    backoff_cols = [pair.backoff for pair in pairs]
    continuations = store(_continuation_counts(ngrams, pairs, order))
    distinct_counts = [
        F.count_if(F.col(name) > 0).alias(f"{name}_kinds") for name in backoff_cols
    ]
    totals = (F.sum(name).alias(f"{name}_total") for name in backoff_cols)
    alphabet_sizes = (
        continuations.filter(F.col("context") == "").agg(*distinct_counts).first()
    )
    contexts = continuations.groupBy("context").agg(*totals, *distinct_counts)
    terms, interpolated = [], []
    for name in backoff_cols:
        discounted_prob = F.try_divide(
            F.greatest(F.col(name) - discount, F.lit(0)), f"{name}_total"
        )
        backoff_weight = F.try_divide(
            discount * F.col(f"{name}_kinds"), f"{name}_total"
        )
        terms.append(F.zeroifnull(discounted_prob).alias(f"{name}_kept"))
        terms.append(F.coalesce(backoff_weight, F.lit(1.0)).alias(f"{name}_passed_on"))
        interpolated.append(
            F.col(f"{name}_kept") + F.col(f"{name}_passed_on") * F.col(name)
        )
    suffix = F.substring("gram", 2, order).alias("suffix")
    levels = store(
        skew_aware_join(continuations, contexts, "context").select(
            "gram", suffix, *terms
        )
    )
    uniform = [("", *(1 / (size + 1) for size in alphabet_sizes))]
    schema = f"suffix string, {_schema_ddl(backoff_cols, 'double')}"
    lower_order = create_literal_df(ngrams.sparkSession, uniform, schema)
    for length in range(1, order):
        level = levels.filter(F.length("gram") == length).join(lower_order, "suffix")
        lower_order = level.select("gram", *interpolated).toDF("suffix", *backoff_cols)
    return counts.select("*", suffix).join(lower_order, "suffix").drop("suffix")


def _compute_log_ratios(
    counts: DataFrame, pairs: list[_Pair], smoothing: SmoothingConfig
) -> DataFrame:
    """Compute the log ratio of each ``gram``, plus a per-context fallback for unseen n-grams."""
    discount = smoothing.discount
    count_cols = [name for pair in pairs for name in pair.classes]
    contexts = counts.groupBy("context").agg(
        *(F.sum(name).alias(f"{name}_total") for name in count_cols),
        # Shrinkage can leave a count below the discount, so cap the discount at the count.
        *(
            F.sum(F.least(name, F.lit(discount))).alias(f"{name}_discounts")
            for name in count_cols
        ),
    )

    def log_probability(count_col: str, backoff_col: str) -> Column:
        discounted = F.greatest(F.col(count_col) - discount, F.lit(0))
        backoff_mass = F.col(f"{count_col}_discounts") * F.col(backoff_col)
        return F.log(
            F.coalesce(
                F.try_divide(discounted + backoff_mass, f"{count_col}_total"),
                backoff_col,
            )
        )

    # The backoff probability of an unseen continuation cancels out of its ratio.
    unit_backoffs = {pair.backoff: F.lit(1.0) for pair in pairs}
    fallbacks = contexts.withColumns({"gram": F.col("context"), **unit_backoffs})
    entries = counts.join(contexts, "context").unionByName(
        fallbacks, allowMissingColumns=True
    )
    ratios = (
        log_probability(pair.toxic, pair.backoff)
        - log_probability(pair.ordinary, pair.backoff)
        for pair in pairs
    )
    return entries.select("gram", *ratios).toDF("gram", *(pair.value for pair in pairs))

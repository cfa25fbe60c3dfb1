"""Count phrases (word n-grams) from the weighted edges of a de Bruijn graph.

Text is split into segments at delimiters. Each word starts one phrase, which extends to the maximum
length or the end of its segment. A full-length phrase is an edge from its prefix node to its suffix
node, and a shorter phrase is a segment suffix. Tasks pre-aggregate identical phrases and bucket
them by first word, which co-locates each edge with the segment suffixes matching its prefixes.
Many phrases are batched into each row to reduce shuffle size.

To handle skew, phrases whose first word is a hot key are bucketed by their first two words, and so
on. Hot prefixes produce partial counts, which a small final aggregation sums.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from terracetalk.llm.batches import CHUNK_BYTES, text_slices
from terracetalk.storage.scratch import store

PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"

# Sampling is used only to plan the shuffle (bucket count and hot prefixes). It takes this fraction
# of the documents, then every PLANNING_SAMPLE_STRIDE-th phrase from them.
PLANNING_SHARE = 0.02
PLANNING_SAMPLE_STRIDE = 16
MIN_BUCKETS = 1024
PHRASES_PER_BUCKET = 1_000_000
MAX_BUSY_PREFIXES = 1_000_000

_NORMALISATION_TABLE = bytes.maketrans(
    f"{ascii_uppercase}\t{PHRASE_DELIMITERS}".encode(),
    f"{ascii_lowercase} ".encode() + b"\n" * len(PHRASE_DELIMITERS),
)
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_NO_WORD = -1
_PHRASE_BATCH_SCHEMA = """
    bucket long, lang string, busy_words byte, phrase string, words array<byte>, count array<int>
"""


def count_frequent_phrases(texts: DataFrame, longest: int, min_count: int) -> DataFrame:
    """Return the exact ``count`` of all words, and of phrases seen at least ``min_count`` times.

    ``texts`` must have non-null ``lang`` and ``text`` columns. The result also has ``lang``,
    ``phrase`` and ``words``, the phrase length in words, which is at most ``longest``.
    """

    def aggregate_bucket(phrase_batches: pa.Table) -> pa.Table:
        return _roll_up_counts(phrase_batches, longest, min_count)

    buckets = build_phrase_batches(texts, longest).groupBy("bucket")
    partial_counts = buckets.applyInArrow(
        aggregate_bucket, "lang string, phrase string, count long, words int"
    )
    counts = partial_counts.groupBy("lang", "words", "phrase").agg(
        F.sum("count").alias("count")
    )
    return counts.filter((F.col("count") >= min_count) | (F.col("words") == 1))


def build_phrase_batches(texts: DataFrame, longest: int) -> DataFrame:
    """Batch each text chunk's phrases into newline-delimited rows keyed by ``bucket``."""
    return texts.mapInArrow(
        partial(_bucket_phrases, longest, *_plan_buckets(texts, longest)),
        _PHRASE_BATCH_SCHEMA,
    )


def _plan_buckets(texts: DataFrame, longest: int) -> tuple[int, np.ndarray]:
    """Return the bucket count and the hashes of hot prefixes (those exceeding half a bucket)."""
    sample = texts.sample(PLANNING_SHARE, seed=0)
    prefixes = store(
        sample.mapInArrow(partial(_sample_prefixes, longest), "prefix long")
    )
    n_phrases = prefixes.count() / (longest - 1)
    buckets = max(
        MIN_BUCKETS,
        int(n_phrases * PLANNING_SAMPLE_STRIDE / PLANNING_SHARE / PHRASES_PER_BUCKET),
    )
    hot_prefixes = (
        prefixes.groupBy("prefix")
        .count()
        .filter(F.col("count") > max(n_phrases / buckets / 2, 1))
    )
    top_prefixes = hot_prefixes.orderBy(F.desc("count"), "prefix").limit(
        MAX_BUSY_PREFIXES
    )
    return buckets, top_prefixes.toArrow()["prefix"].to_numpy()


@dataclass(frozen=True)
class _Phrases:
    """Distinct phrases in a text chunk. ``words[i, j]`` is the id of word i in phrase j."""

    vocabulary: pa.Array
    words: np.ndarray
    languages: pa.DictionaryArray
    counts: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch, longest: int) -> "_Phrases":
        texts = [
            text.translate(_NORMALISATION_TABLE)
            for text in rows["text"].cast("binary").to_pylist()
        ]
        segments = pc.split_pattern(pa.array(texts, pa.large_binary()), "\n")
        tokens = pc.split_pattern(segments.flatten(), " ")
        is_word = pc.binary_length(tokens.flatten()).cast("bool")
        encoded = tokens.flatten().dictionary_encode().filter(is_word)
        segment_ids = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        languages = rows["lang"].dictionary_encode()
        columns = {
            "lang": languages.indices.take(pc.list_parent_indices(segments)).take(
                segment_ids
            )
        }
        padded_word_ids, padded_segment_ids = (
            np.pad(values, (0, longest), constant_values=_NO_WORD)
            for values in (encoded.indices.to_numpy(), segment_ids)
        )
        for shift in range(longest):
            window = slice(shift, shift + len(segment_ids))
            columns[str(shift)] = np.where(
                padded_segment_ids[window] == segment_ids,
                padded_word_ids[window],
                _NO_WORD,
            )
        groups = pa.table(columns).group_by(list(columns), use_threads=False)
        phrase_counts = groups.aggregate([([], "count_all")])
        return cls(
            encoded.dictionary,
            np.stack(
                [phrase_counts[str(shift)].to_numpy() for shift in range(longest)]
            ),
            pa.DictionaryArray.from_arrays(
                phrase_counts["lang"].to_numpy(), languages.dictionary
            ),
            phrase_counts["count_all"].to_numpy().astype(np.int32),
        )

    def prefix_hashes(self) -> Iterator[np.ndarray]:
        """Yield the phrases' prefix hashes, shortest first. Hashes are consistent across tasks."""
        vocabulary = self.vocabulary.to_numpy(zero_copy_only=False)
        word_hashes = np.array([*map(xxh3_64_intdigest, vocabulary), 0], np.uint64)
        hashes = np.uint64(0)
        for word_ids in self.words:
            hashes = (hashes + word_hashes[word_ids]) * _HASH_FACTOR
            yield (hashes >> 16).view(np.int64)

    def spelled(self, order: np.ndarray) -> pa.Array:
        indices = (
            pa.array(row, mask=row == _NO_WORD)
            for row in self.words.take(order, axis=1)
        )
        words = map(self.vocabulary.take, indices)
        separator = pa.scalar(" ", pa.large_binary())
        return pc.binary_join_element_wise(*words, separator, null_handling="skip")


def _iter_phrase_chunks(
    batches: Iterator[pa.RecordBatch], longest: int
) -> Iterator[_Phrases]:
    for batch in batches:
        for rows in text_slices(batch["text"], 2 * CHUNK_BYTES):
            phrases = _Phrases.of(batch[rows], longest)
            if len(phrases.counts):
                yield phrases
    pa.default_memory_pool().release_unused()


def _sample_prefixes(
    longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for phrases in _iter_phrase_chunks(batches, longest):
        *prefixes, _ = phrases.prefix_hashes()
        yield pa.record_batch(
            {"prefix": np.stack(prefixes)[:, ::PLANNING_SAMPLE_STRIDE].ravel()}
        )


def _bucket_phrases(
    longest: int, buckets: int, busy: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for phrases in _iter_phrase_chunks(batches, longest):
        bucket_key, *longer_prefixes = phrases.prefix_hashes()
        hot_prefix_lengths = np.zeros(len(bucket_key), np.int8)
        for longer_prefix in longer_prefixes:
            is_hot = pc.is_in(bucket_key, pa.array(busy)).to_numpy(zero_copy_only=False)
            bucket_key = np.where(is_hot, longer_prefix, bucket_key)
            hot_prefix_lengths = hot_prefix_lengths + is_hot
        bucket = bucket_key % buckets
        language = phrases.languages.indices.to_numpy().astype(np.int64)
        batch_key = (language * buckets + bucket) * longest + hot_prefix_lengths
        order = np.argsort(
            batch_key.astype(np.min_scalar_type(batch_key.max())), kind="stable"
        )
        offsets = np.flatnonzero(
            np.diff(batch_key[order], prepend=-1, append=-1)
        ).astype(np.int32)
        first_indices = order[offsets[:-1]]
        to_list_array = partial(pa.ListArray.from_arrays, offsets)
        lines = pc.binary_join(
            to_list_array(phrases.spelled(order)), pa.scalar("\n", pa.large_binary())
        )
        yield pa.record_batch(
            {
                "bucket": bucket[first_indices],
                "lang": phrases.languages.take(first_indices).dictionary_decode(),
                "busy_words": hot_prefix_lengths[first_indices],
                "phrase": lines.cast(pa.binary()).view(pa.string()),
                "words": to_list_array(
                    (phrases.words != _NO_WORD).sum(axis=0, dtype=np.int8)[order]
                ),
                "count": to_list_array(phrases.counts[order]),
            }
        )


def _roll_up_counts(phrase_batches: pa.Table, longest: int, min_count: int) -> pa.Table:
    """Sum a bucket's phrase counts and roll them up into successively shorter prefixes.

    Infrequent phrases are dropped after being rolled up, except for hot prefixes, whose counts in
    this bucket are only partial.
    """
    languages = phrase_batches["lang"].combine_chunks().dictionary_encode()
    batch_indices = pc.list_parent_indices(phrase_batches["words"])
    lengths = pc.list_flatten(phrase_batches["words"])
    phrases = pa.table(
        {
            "lang": languages.indices.take(batch_indices),
            "phrase": pc.list_flatten(pc.split_pattern(phrase_batches["phrase"], "\n")),
            "count": pc.list_flatten(phrase_batches["count"]).cast(pa.int64()),
            "busy_words": phrase_batches["busy_words"].take(batch_indices),
        }
    )
    prefix_counts, results = phrases[:0], []
    for length in range(longest, 0, -1):
        partial_counts = pa.concat_tables(
            [prefix_counts, phrases.filter(pc.equal(lengths, length))]
        )
        counts = (
            partial_counts.group_by(["lang", "phrase"], use_threads=False)
            .aggregate([("count", "sum"), ("busy_words", "max")])
            .rename_columns(phrases.column_names)
        )
        is_frequent = pc.greater_equal(counts["count"], min_count if length > 1 else 1)
        candidates = counts.filter(
            pc.or_(is_frequent, pc.greater_equal(counts["busy_words"], length))
        )
        results.append(
            candidates.append_column(
                "words", [np.full(len(candidates), length, np.int32)]
            )
        )
        split_phrases = pc.split_pattern(
            counts["phrase"], " ", max_splits=1, reverse=True
        )
        prefix_counts = counts.set_column(
            1, "phrase", pc.list_element(split_phrases, 0)
        )
    combined = pa.concat_tables(results).drop_columns("busy_words").combine_chunks()
    return combined.set_column(0, "lang", languages.dictionary.take(combined["lang"]))

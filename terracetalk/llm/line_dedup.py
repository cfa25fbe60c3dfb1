"""Remove duplicate runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window is a minimal run of lines that meets the removal threshold. Winnowing selects the minimum
line hash in each window as its fingerprint. Identical windows select the same line, so every
duplicate run is guaranteed to share fingerprints with its earlier occurrence.

Positions are joined on fingerprint. When a fingerprint occurs more than once, the match is extended
in both directions to each window that selected it, then compared by digest with that window's first
occurrence. Overlapping or adjacent matches are merged into runs. There is no all-pairs comparison,
so the join does not blow up on very frequent lines or passages.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh3_64_intdigest

from terracetalk.llm.batches import (
    document_identity,
    map_texts,
    sanitize_text,
    text_slices,
)
from terracetalk.operators.joins import skew_aware_join
from terracetalk.storage.scratch import store

_LINE_FEATURES_SCHEMA = (
    "struct<hashes: array<long>, words: array<int>, selected: array<int>>"
)
_LINE_FEATURES_ARROW_TYPE = pa.struct(
    {
        "hashes": pa.list_(pa.int64()),
        "words": pa.list_(pa.int32()),
        "selected": pa.list_(pa.int32()),
    }
)
_MATCHES_SCHEMA = "array<struct<digest: binary, start: int, stop: int>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct({"digest": pa.binary(), "start": pa.int32(), "stop": pa.int32()})
)


@dataclass(frozen=True)
class RunThreshold:
    """Minimum size of a removable run. Reaching either ``lines`` or ``words`` is enough."""

    lines: int = 3
    words: int = 50


def drop_repeated_lines(
    documents: DataFrame, shortest: RunThreshold = RunThreshold()
) -> DataFrame:
    """Remove long runs of lines from each ``text`` if they also occur earlier in the corpus.

    Earlier means in a document with a lower id, or earlier in the same document, so the first
    occurrence of every line is kept. Comparison ignores leading and trailing whitespace. Blank
    lines are ignored when matching and are removed only inside a run.

    All rows and columns are returned, plus ``removed_lines``, which overwrites any existing column
    of that name. Null text stays null, and text with all lines removed becomes empty. Rows with the
    same id and text are treated as one document and get the same edits. Null ids sort first, and
    different texts with the same id are ordered by hash.

    Runs below the ``shortest`` threshold, such as a closing brace in code, are kept regardless of
    frequency. Each text is processed in full, whatever its length.
    """
    features_col = map_texts(
        partial(_extract_line_features, shortest=shortest), _LINE_FEATURES_SCHEMA
    )
    features = documents.select(document_identity(), features_col.alias("outline"))
    features = store(features.select("document", "outline.*"))
    matches = _extend_matches(_with_shared_positions(features), shortest)
    rows = documents.select(document_identity(), F.struct("*").alias("row"))
    return _remove_spans(
        rows.join(_find_duplicate_spans(store(matches)), "document", "left")
    )


def winnow(
    hashes: list[int], word_counts: list[int], shortest: RunThreshold
) -> set[tuple[int, int, int]]:
    """Return (start, stop, selected line) for the windows that start or end at each line."""
    n_lines = len(word_counts)
    backward_windows = {
        (n_lines - stop, n_lines - start)
        for start, stop in _windows(word_counts[::-1], shortest)
    }
    return {
        (start, stop, min(range(start, stop), key=hashes.__getitem__))
        for start, stop in backward_windows.union(_windows(word_counts, shortest))
    }


def _windows(
    word_counts: list[int], shortest: RunThreshold
) -> Iterator[tuple[int, int]]:
    start = window_words = 0
    for stop, line_words in enumerate(word_counts, 1):
        window_words += line_words
        while start < stop and (
            stop - start >= shortest.lines or window_words >= shortest.words
        ):
            yield start, stop
            window_words -= word_counts[start]
            start += 1


def _extract_line_features(texts: pa.Array, shortest: RunThreshold) -> pa.Array:
    features = []
    for text in texts.cast(pa.binary()).to_pylist():
        lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
        hashes = [xxh3_64_intdigest(line) - 2**63 for line in lines]
        word_counts = [len(line.split(None, shortest.words)) for line in lines]
        selected = {
            position for _, _, position in winnow(hashes, word_counts, shortest)
        }
        features.append((hashes, word_counts, sorted(selected)))
    return pa.array(features, _LINE_FEATURES_ARROW_TYPE)


def _with_shared_positions(features: DataFrame) -> DataFrame:
    """Add ``shared``, the positions of duplicate fingerprints, and drop documents with none."""
    positions = features.withColumn("position", F.explode("selected")).select(
        "document", "position", F.get("hashes", F.col("position")).alias("fingerprint")
    )
    duplicates = positions.groupBy("fingerprint").count().filter(F.col("count") > 1)
    shared_positions = (
        skew_aware_join(positions, duplicates, "fingerprint", "left_semi")
        .groupBy("document")
        .agg(F.collect_set("position").alias("shared"))
    )
    return features.join(shared_positions, "document")


def _extend_matches(features: DataFrame, shortest: RunThreshold) -> DataFrame:
    def extend_batch(
        hashes: pa.Array, word_counts: pa.Array, shared_positions: pa.Array
    ) -> pa.Array:
        documents = zip(
            hashes.to_pylist(),
            word_counts.to_pylist(),
            map(set, shared_positions.to_pylist()),
        )
        return pa.array(
            [_extend_shared_positions(*doc, shortest) for doc in documents],
            _MATCHES_ARROW_TYPE,
        )

    matches = F.arrow_udf(extend_batch, _MATCHES_SCHEMA)("hashes", "words", "shared")
    return features.select("document", F.inline(matches))


def _extend_shared_positions(
    hashes: list[int],
    word_counts: list[int],
    shared_positions: set[int],
    shortest: RunThreshold,
) -> list[tuple[bytes, int, int]]:
    """Return (digest, start, stop) for each window that selected a shared position."""
    hash_array = np.array(hashes, "<i8")
    return [
        (xxh3_128_digest(hash_array[start:stop]), start, stop)
        for start, stop, position in winnow(hashes, word_counts, shortest)
        if position in shared_positions
    ]


def _find_duplicate_spans(matches: DataFrame) -> DataFrame:
    """Collect line ``spans`` per ``document``, excluding the first occurrence of each digest."""
    location = F.struct("document", "start")
    first_occurrences = (
        matches.groupBy("digest")
        .agg(F.min(location).alias("first"), F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )
    duplicates = skew_aware_join(matches, first_occurrences, "digest").filter(
        location != F.col("first")
    )
    return duplicates.groupBy("document").agg(
        F.collect_set(F.array("start", "stop")).alias("spans")
    )


def _remove_spans(rows: DataFrame) -> DataFrame:
    def edit_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        result_type = pa.struct({"text": pa.string(), "removed_lines": pa.int32()})
        for texts, spans in batches:
            for chunk in text_slices(texts):
                edited = map(
                    _delete_lines, texts[chunk].to_pylist(), spans[chunk].to_pylist()
                )
                yield pa.array(list(edited), result_type)

    # Send only the texts that need editing to the Python worker.
    has_duplicates = F.col("spans").isNotNull()
    edit_udf = F.arrow_udf(edit_batches, "struct<text: string, removed_lines: int>")
    rows = rows.withColumn(
        "edited",
        edit_udf(
            F.when(has_duplicates, sanitize_text("row.text")).otherwise(""), "spans"
        ),
    )
    text = F.when(has_duplicates, F.col("edited.text")).otherwise(F.col("row.text"))
    row = F.col("row").withField("text", text)
    row = row.withField("removed_lines", F.col("edited.removed_lines"))
    return rows.select(row.alias("row")).select("row.*")


def _delete_lines(text: str, spans: list[list[int]] | None) -> tuple[str, int]:
    lines = text.encode().split(b"\n")
    nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
    deleted_indices = set()
    for start, stop in spans or ():
        deleted_indices.update(
            range(nonblank_indices[start], nonblank_indices[stop - 1] + 1)
        )
    remaining_lines = (
        line for index, line in enumerate(lines) if index not in deleted_indices
    )
    return b"\n".join(remaining_lines).decode(), len(deleted_indices)

"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and Golay fuzzy keys.

Fingerprints are deduplicated before blocking keys are generated. A sort-merge self-join on the keys
verifies each pair's Hamming distance and emits a spanning forest instead of all pairs. Fingerprints
in an oversized bucket fall back to a second exact blocking scheme with bounded bucket sizes.
Connected components then give the transitive closure of the links.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from terracetalk.llm.batches import document_identity, map_texts, sanitize_text
from terracetalk.llm.golay import GUARANTEED_DISTANCE, fuzzy_keys
from terracetalk.operators.components import find_component_roots
from terracetalk.operators.joins import skew_aware_join, broadcast_if_small
from terracetalk.operators.ordering import top_n_per_group
from terracetalk.storage.scratch import store

SEED = 42
SHINGLES_PER_CHUNK = (1 << 16) - 1
# A masked key ignores three hex digits, so at most this many distinct fingerprints can share one.
MAX_BUCKET_SIZE = 16**GUARANTEED_DISTANCE
FINGERPRINTS_PER_BATCH = 2048
# Each fingerprint fans out to about 45 keys, which Spark cannot account for when sizing tasks.
FINGERPRINTS_PER_TASK = 25_000
MAX_TASKS = 100_000

KeyFunction = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = GUARANTEED_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a long) and ``component_id``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and each
    connected component is identified by its smallest id. Words are split on ASCII whitespace, and
    only A to Z are lowercased. A text shorter than a shingle forms one shingle. A null or blank
    text has fingerprint zero and is linked like any other. Duplicate rows and rows with a null id
    each produce an output row; other columns are ignored. Texts are never truncated.
    """
    fingerprints = _materialise_fingerprints(documents, shingle_words)
    with_roots = _with_roots(fingerprints, max_distance).select("document.doc_id", "*")
    component_ids = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return skew_aware_join(with_roots, component_ids, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = GUARANTEED_DISTANCE,
    unabridged: DataFrame | None = None,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows with the same id and text are deduplicated. Null ids sort last, and different texts with
    the same id are treated as different documents.

    Line-level deduplication reduces a near duplicate to the lines that differ, so the original
    documents can be passed as ``unabridged``. Near duplicates are then dropped first by original
    text and then by current text. An original is used only if it has the same id as a current
    document and contains all of its lines.
    """
    fingerprints = _materialise_fingerprints(
        documents, shingle_words, with_lines=unabridged is not None
    )
    if unabridged is not None:
        originals = _materialise_fingerprints(
            unabridged, shingle_words, with_lines=True
        )
        retained = _select_representatives(
            store(_restore_original_fingerprints(fingerprints, originals)), max_distance
        )
        fingerprints = store(
            fingerprints.drop("lines").join(retained, "document", "left_semi")
        )
    rows = documents.select(document_identity(), F.struct("*").alias("row"))
    # Drop exact duplicates before the only shuffle of the texts. A semi-join would be pushed down
    # below this step.
    deduplicated = top_n_per_group(rows, ["document"], ["document"], 1)
    return deduplicated.join(
        _select_representatives(fingerprints, max_distance), "document"
    ).select("row.*")


def find_fingerprint_roots(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Map each non-root ``fingerprint`` to its ``root``, the smallest one in its component.

    ``max_bucket_size`` is the threshold for oversized buckets and affects only the query plan.
    """
    if not 0 <= max_distance <= GUARANTEED_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {GUARANTEED_DISTANCE}")
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(fingerprints.count() // FINGERPRINTS_PER_TASK, MAX_TASKS), parallelism
    )
    distinct = fingerprints.distinct().repartition(num_partitions)
    keys = _with_blocking_keys(distinct, fuzzy_keys)
    hot_keys = store(
        keys.groupBy("key")
        .count()
        .filter(F.col("count") > max_bucket_size)
        .select("key")
    )
    if not hot_keys.isEmpty():
        hot_keys = broadcast_if_small(hot_keys)
        hot_fingerprints = (
            keys.join(hot_keys, "key", "left_semi").select("fingerprint").distinct()
        )
        keys = keys.join(hot_keys, "key", "left_anti").union(
            _with_blocking_keys(hot_fingerprints, _build_masked_keys)
        )
    links = (
        keys.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(
            partial(_merge_join, max_distance=max_distance), "node long, root long"
        )
    )
    return find_component_roots(links).toDF("fingerprint", "root")


def _materialise_fingerprints(
    documents: DataFrame, shingle_words: int, with_lines: bool = False
) -> DataFrame:
    """Materialise each row's ``document``, ``fingerprint`` and, optionally, hashed ``lines``."""
    fingerprint = map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )
    line_hashes = F.transform(
        F.array_remove(F.split(sanitize_text(), "\n"), ""), lambda line: F.hash(line)
    )
    extra_cols = [line_hashes.alias("lines")] if with_lines else []
    return store(
        documents.select(
            document_identity(), fingerprint.alias("fingerprint"), *extra_cols
        )
    )


def _restore_original_fingerprints(
    fingerprints: DataFrame, originals: DataFrame
) -> DataFrame:
    doc_id = F.col("document.doc_id").alias("doc_id")
    originals_by_id = originals.groupBy(doc_id).agg(
        F.min(F.struct("fingerprint", "lines")).alias("earlier")
    )
    is_subset = F.size(F.array_except("lines", "earlier.lines")) == 0
    fingerprint = F.when(is_subset, F.col("earlier.fingerprint")).otherwise(
        F.col("fingerprint")
    )
    joined = fingerprints.select("*", doc_id).join(originals_by_id, "doc_id", "left")
    return joined.select("document", fingerprint.alias("fingerprint"))


def _with_roots(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add the ``root`` fingerprint of each row's group."""
    roots = find_fingerprint_roots(fingerprints.select("fingerprint"), max_distance)
    joined = fingerprints.join(roots, "fingerprint", "left")
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _select_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    sort_key = F.struct(F.col("document.doc_id").isNull(), "document")
    groups = _with_roots(fingerprints, max_distance).groupBy("root")
    return groups.agg(F.min_by("document", sort_key).alias("document"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    bits = [
        _majority_bits(text, shingle_words)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return pa.array(np.packbits(bits).view("<i8"))


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)


def _with_blocking_keys(fingerprints: DataFrame, key_fn: KeyFunction) -> DataFrame:
    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), FINGERPRINTS_PER_BATCH):
                values = (
                    batch["fingerprint"].slice(start, FINGERPRINTS_PER_BATCH).to_numpy()
                )
                keys, row_indices = key_fn(values)
                yield pa.record_batch({"key": keys, "fingerprint": values[row_indices]})

    return fingerprints.mapInArrow(generate_keys, "key long, fingerprint long")


def _build_masked_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build one key per mask of three hex digits, so some mask covers any three differing bits."""
    digit_masks = [0xF << shift for shift in range(0, 64, 4)]
    masks = np.array(
        [sum(combo) for combo in combinations(digit_masks, GUARANTEED_DISTANCE)],
        np.uint64,
    )
    salts = np.array([xxh64_intdigest(mask.tobytes()) for mask in masks], np.uint64)
    keys = (fingerprints[:, None] | masks.view(np.int64)) ^ salts.view(np.int64)
    return keys.ravel(), np.repeat(np.arange(len(fingerprints)), len(masks))


def _merge_join(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield links within each run of equal keys, carrying a batch's last run over to the next."""
    keys = fingerprints = np.empty(0, np.int64)
    for batch in filter(len, batches):
        keys = np.concatenate([keys, batch["key"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        split_idx = np.searchsorted(keys, keys[-1])
        yield _build_spanning_forest(
            _find_close_pairs(keys[:split_idx], fingerprints[:split_idx], max_distance)
        )
        keys = keys[split_idx:]
        fingerprints = fingerprints[split_idx:]
    yield _build_spanning_forest(_find_close_pairs(keys, fingerprints, max_distance))


def _find_close_pairs(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    pairs = [np.empty((2, 0), np.int64)]
    next_key_matches = np.append(keys[1:] == keys[:-1], False)
    left = right = np.flatnonzero(next_key_matches)
    while len(left):
        right = right + 1
        is_close = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        pairs.append(
            np.stack([fingerprints[left[is_close]], fingerprints[right[is_close]]])
        )
        has_next = next_key_matches[right]
        left, right = left[has_next], right[has_next]
    return np.hstack(pairs)


def _build_spanning_forest(pairs: np.ndarray) -> pa.RecordBatch:
    """Reduce ``pairs`` to at most one link per fingerprint, preserving connectivity."""
    nodes, endpoints = np.unique(pairs, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    has_parent = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[has_parent], "root": nodes[roots][has_parent]}
    )

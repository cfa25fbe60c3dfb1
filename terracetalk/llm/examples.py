"""Deduplication of labelled texts, so that heavily duplicated texts are not overrepresented.

Each text gets a bottom-k MinHash sketch of its 16-byte shingles. Texts are bucketed by label and
minimum hash, then compared with the most common sketch in their bucket. Only near-duplicates are
dropped. Texts that merely share a line or passage are kept, however common it is.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terracetalk.llm.batches import map_texts
from terracetalk.operators.joins import skew_aware_join, broadcast_if_small
from terracetalk.operators.ordering import top_n_per_group
from terracetalk.storage.scratch import store

SKETCH_HASHES = 32
MIN_OVERLAP = 0.8
_HASH_FACTOR = np.int64(0x2545F4914F6CDD1D)


def deduplicate_examples(examples: DataFrame, label_col: str) -> DataFrame:
    """Drop exact and near-duplicates within each label, returning ``text`` and the label column.

    Texts must be non-null. A near-duplicate is missed if its edit changes the minimum hash.
    """
    keyed = examples.select(
        "text", label_col, F.xxhash64("text", label_col).alias("example")
    )
    distinct = top_n_per_group(keyed, ["example"], ["example"], 1).drop("position")
    sketched = store(
        distinct.withColumn(
            "sketch", map_texts(_compute_minhash_sketches, "array<int>")
        )
    )
    near_duplicates = broadcast_if_small(
        store(_find_near_duplicates(sketched, label_col))
    )
    return sketched.join(near_duplicates, "example", "left_anti").select(
        "text", label_col
    )


def _find_near_duplicates(sketched: DataFrame, label_col: str) -> DataFrame:
    bucket = F.xxhash64(label_col, F.array_min("sketch")).alias("bucket")
    sketches = sketched.select(bucket, "sketch", "example")
    representatives = (
        sketches.groupBy("bucket", "sketch")
        .agg(F.count("*").alias("texts"), F.min("example").alias("example"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("texts", "example", "sketch")).alias("usual"),
            F.sum("texts").alias("texts"),
        )
        .filter(F.col("texts") > 1)
    )
    overlap = F.size(F.array_intersect("sketch", "usual.sketch"))
    is_similar = overlap >= MIN_OVERLAP * F.greatest(
        F.size("sketch"), F.size("usual.sketch")
    )
    candidates = skew_aware_join(sketches, representatives, "bucket")
    return candidates.filter(
        is_similar & (F.col("example") != F.col("usual.example"))
    ).select("example")


def _compute_minhash_sketches(texts: pa.Array) -> pa.Array:
    sketches = []
    for text in texts.cast(pa.binary()).to_pylist():
        padded = text.ljust(16)
        windows = np.ndarray(len(padded) - 7, "<i8", padded, strides=(1,))
        hashes = ((windows[:-8] * _HASH_FACTOR).byteswap() + windows[8:]) * _HASH_FACTOR
        hashes = np.sort((hashes >> 32).astype(np.int32))
        sketches.append(
            hashes[np.append(True, hashes[1:] != hashes[:-1])][:SKETCH_HASHES]
        )
    return pa.array(sketches, pa.list_(pa.int32()))

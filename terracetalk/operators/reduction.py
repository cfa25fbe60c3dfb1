"""Semi-join reduction: prefilter a table by join key before the join shuffles it.

Key range predicates are applied first because they are pushed down to the scan. When keys are
scattered, ranges prune very little, so a Bloom filter built from the other side's keys drops
unmatched rows as they are read. Neither filter has false negatives, so the join result is the same.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terracetalk.operators.joins import skew_aware_join, in_ranges, compute_key_ranges
from terracetalk.storage.scratch import store

# Blocked Bloom filter: a key sets one bit per word of one block (Putze, Sanders and Singler, 2007).
WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 32
# The filter is broadcast, so cap it at 64 MB. At capacity, the false positive rate is about 20%.
MAX_BLOCKS = 1 << 20
MAX_KEYS = 100 * MAX_BLOCKS
# A filter is built only if it can drop about half the keys.
MIN_REDUCTION_RATIO = 2


def apply_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, key: str, key_count: int
) -> DataFrame:
    """Keep the ``rows`` whose ``key`` occurs in ``keys_df``, with about 0.1% false positives.

    ``rows`` is not shuffled. ``key_count`` sizes the filter; if there are too many keys for a
    filter to be effective, all rows are returned.
    """
    if key_count > MAX_KEYS:
        return rows
    key_col = F.col(key).cast("long")
    block = F.pmod(
        F.hash(key_col), min(max(ceil(key_count / KEYS_PER_BLOCK), 1), MAX_BLOCKS)
    )
    bit_positions = {
        f"_word_{i}": F.shiftright(F.xxhash64(key_col), 6 * i)
        .bitwiseAND(63)
        .cast("int")
        for i in range(WORDS_PER_BLOCK)
    }
    words = (
        F.bit_or(_bit_mask(bit)).alias(word) for word, bit in bit_positions.items()
    )
    bloom_df = store(
        keys_df.filter(key_col.isNotNull()).groupBy(block.alias("_block")).agg(*words)
    )
    all_bits_set = (
        F.least(*(F.bit_get(word, bit) for word, bit in bit_positions.items())) == 1
    )
    return rows.join(
        F.broadcast(bloom_df), (block == F.col("_block")) & all_bits_set, "left_semi"
    )


def prefilter_by_keys(
    rows: DataFrame,
    keys_df: DataFrame,
    key: str,
    min_ratio: float = MIN_REDUCTION_RATIO,
) -> DataFrame:
    """Keep the ``rows`` whose ``key`` occurs in ``keys_df``, allowing false positives.

    Eagerly scans the key column of ``keys_df``, and that of ``rows`` if it is large. A Bloom filter
    is built if range filtering leaves more than ``min_ratio`` distinct keys per key in ``keys_df``.
    """
    ranges, key_count = compute_key_ranges(keys_df, key)
    in_range_df = rows.filter(in_ranges(key, ranges))
    if is_broadcastable(rows) or key_count > MAX_KEYS:
        return in_range_df
    if (
        in_range_df.agg(F.approx_count_distinct(key)).first()[0]
        <= min_ratio * key_count
    ):
        return in_range_df
    return apply_bloom_filter(in_range_df, keys_df, key, key_count)


def prefiltered_semi_join(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Left semi join ``rows`` to ``keys_df`` on ``key``, prefiltering to reduce the shuffle."""
    candidates = prefilter_by_keys(rows, keys_df, key)
    return skew_aware_join(candidates, keys_df.select(key), key, "left_semi").select(
        *rows.columns
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within Spark's auto-broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _bit_mask(bit: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit)

"""Distributed bootstrap resampling for many groups of any size.

Identical observations in a group are first aggregated into one profile (the measure values and
their count), so cost scales with the number of distinct profiles. A group with many profiles is
hash-partitioned into blocks. Each block uses the group's seed to derive the same allocation of a
resample's draws across blocks, then samples its own share. The combined result is equivalent to
sampling with replacement from the whole group.

Sampling uses numpy, which must be installed on the executors.
"""

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terracetalk.operators.joins import skew_aware_join, broadcast_if_small
from terracetalk.operators.mentions import sums
from terracetalk.storage.scratch import store

PROFILES_PER_BLOCK = 2048
BLOCKS_PER_BATCH = 32
BLOCKS_PER_TASK = 2000


def compute_bootstrap_sums(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], n_resamples: int
) -> DataFrame:
    """Sum ``measures`` per group and bootstrap resample, drawing as many rows as the group has.

    Keys and measures must not be null, and measures must be integers. A group of identical rows
    yields a single row. The draws depend only on the group's keys and values, not on row order.
    """
    keys = list(keys)
    blocks = store(_build_blocks(df, keys, measures))
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(ceil(blocks.count() / BLOCKS_PER_TASK), parallelism)
    single_block_sums, partial_sums = (
        _resample_blocks(
            blocks.filter(cond).repartition(n_partitions), keys, measures, n_resamples
        )
        for cond in (F.size("sizes") == 1, F.size("sizes") > 1)
    )
    multi_block_sums = partial_sums.groupBy(*keys, "resample").agg(*sums(measures))
    return single_block_sums.unionByName(multi_block_sums).drop("resample")


def _build_blocks(df: DataFrame, keys: list[str], measures: Sequence[str]) -> DataFrame:
    """Hash-partition each group's profiles into blocks and return one row per block.

    ``profiles`` is a flat array of each profile's measures followed by its count. ``sizes`` holds
    the observation count of every block in the group, and ``place`` is this block's index in it.
    """
    profiles = store(df.groupBy(*keys, F.array(*measures).alias("profile")).count())
    n_blocks = profiles.groupBy(keys).agg(
        F.ceil(F.count("*") / PROFILES_PER_BLOCK).alias("width")
    )
    large_groups = broadcast_if_small(store(n_blocks.filter("width > 1")))
    block_id = F.pmod(F.xxhash64("profile"), F.coalesce("width", F.lit(1))).alias(
        "block"
    )
    weighted_profiles = F.sort_array(
        F.collect_list(F.array_append("profile", F.col("count")))
    )
    blocks = store(
        profiles.join(large_groups, keys, "left")
        .groupBy(*keys, block_id)
        .agg(
            F.flatten(weighted_profiles).alias("profiles"), F.sum("count").alias("size")
        )
    )
    layout = F.sort_array(F.collect_list(F.struct("block", "size"))).alias("layout")
    return skew_aware_join(blocks, blocks.groupBy(keys).agg(layout), keys).select(
        *keys,
        "profiles",
        F.col("layout.size").alias("sizes"),
        (F.array_position("layout.block", F.col("block")) - 1).alias("place"),
        F.shiftrightunsigned(F.xxhash64(*keys), 1).alias("seed"),
    )


def _resample_blocks(
    blocks: DataFrame, keys: list[str], measures: Sequence[str], n_resamples: int
) -> DataFrame:
    columns = ["resample", *measures]

    def resample_block(
        profiles: list[int], sizes: list[int], place: int, seed: int
    ) -> np.ndarray:
        matrix = np.reshape(profiles, (-1, len(columns)))
        n_rows = sum(sizes)
        n_reps = 1 if len(matrix) == len(sizes) == 1 else n_resamples
        n_draws = np.random.default_rng(seed).multinomial(
            n_rows, np.divide(sizes, n_rows), n_reps
        )
        block_rng = np.random.default_rng([seed, place + 1])
        weights = block_rng.multinomial(n_draws[:, place], matrix[:, -1] / sizes[place])
        return np.column_stack([np.arange(n_reps), weights @ matrix[:, :-1]])

    def resample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCKS_PER_BATCH):
                chunk = batch.slice(start, BLOCKS_PER_BATCH)
                results = [
                    resample_block(**row)
                    for row in chunk.drop_columns(keys).to_pylist()
                ]
                groups = chunk.select(keys).take(
                    np.repeat(range(len(chunk)), [*map(len, results)])
                )
                yield pa.record_batch(
                    [*groups.columns, *np.vstack(results).T], [*keys, *columns]
                )

    schema = blocks.select(
        *keys, *(F.lit(None).cast("long").alias(col) for col in columns)
    ).schema
    return blocks.mapInArrow(resample_batches, schema)

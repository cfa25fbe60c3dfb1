"""Partition sizing and salting to bound the rows per task, regardless of table size.

Spark sizes partitions by compressed bytes. Rows of a few ids take 10 to 30 times that much memory
in the sorts and hash tables of a join or distinct count, so those stages are sized by row count.
"""

from collections.abc import Sequence
from math import ceil
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.operators.joins import skew_aware_join
from terracetalk.operators.reduction import is_broadcastable

ROWS_PER_TASK = 500_000
SAMPLES_PER_TASK = 500
# A key is hot if its row count exceeds this fraction of ROWS_PER_TASK.
HOT_KEY_FRACTION = 0.25
PARTITION_HINT_KEY = "terracetalk.tasks"


def estimate_partitions(spark: SparkSession, row_count: float) -> int | None:
    """Return a partition count of at least one per core, or ``None`` if one task is enough."""
    if row_count <= ROWS_PER_TASK:
        return None
    return max(ceil(row_count / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def estimate_partitions_by_key(rows: DataFrame, key: str) -> int | None:
    """Apply :func:`estimate_partitions` to a sampled estimate of the non-null ``key`` count.

    Return ``None`` if a single key exceeds the per-task row limit: adaptive execution can split
    such a key, but only in a shuffle that it has sized itself.
    """
    if rows.isStreaming or is_broadcastable(rows):
        return None
    fraction = _sample_fraction()
    key_counts = rows.select(key).dropna().sample(fraction, seed=0).groupBy(key).count()
    total_count, max_count = key_counts.agg(F.sum("count"), F.max("count")).first()
    if not total_count or max_count / fraction > ROWS_PER_TASK:
        return None
    return estimate_partitions(rows.sparkSession, total_count / fraction)


def repartition_by_keys(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Repartition ``rows`` by ``keys`` into ``tasks`` partitions. No-op if ``tasks`` is unset."""
    return rows.repartition(tasks, *keys) if tasks else rows


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    tasks: int | None,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: Literal["inner", "left_semi"] = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with few rows per key, in ``tasks`` balanced partitions.

    Hot keys are detected by eager sampling. Their rows are salted with a hash of ``salt_cols``,
    and the matching ``lookup`` rows are replicated for each salt value. Falls back to
    :func:`skew_aware_join` if ``tasks`` is unset or ``lookup`` can be broadcast.
    """
    if not tasks or is_broadcastable(lookup):
        return skew_aware_join(rows, lookup, keys, how)
    # Equal keys only produce the same hash if they have the same type on both sides.
    key = F.xxhash64(
        *(F.col(name).try_cast(rows.schema[name].dataType) for name in keys)
    )
    fraction = _sample_fraction()
    key_counts = rows.select(*keys).sample(fraction, seed=0).groupBy(key).count()
    hot_keys = key_counts.filter(
        F.col("count") > HOT_KEY_FRACTION * ROWS_PER_TASK * fraction
    ).collect()
    num_salts = F.when(key.isin([row[0] for row in hot_keys]), tasks).otherwise(1)
    join_keys = [*keys, "_part"]
    rows = repartition_by_keys(
        rows.withColumn("_part", F.pmod(F.hash(*salt_cols), num_salts)),
        tasks,
        *join_keys,
    )
    lookup = lookup.withColumn("_part", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    lookup = repartition_by_keys(lookup, tasks, *join_keys)
    if how == "left_semi":
        # Inner-join on distinct keys, since Spark would push a semi-join below the repartition.
        lookup = lookup.select(*join_keys).distinct()
    return rows.join(lookup, join_keys).drop("_part")


def set_partition_hint(rows: DataFrame, tasks: int | None, column: str) -> DataFrame:
    """Store the partition count for downstream stages in ``column``'s metadata, if it exists."""
    if not tasks or column not in rows.columns:
        return rows
    return rows.withMetadata(column, {PARTITION_HINT_KEY: tasks})


def get_partition_hint(rows: DataFrame) -> int | None:
    """Return the partition count stored by :func:`set_partition_hint`, if any."""
    return (
        max(field.metadata.get(PARTITION_HINT_KEY, 0) for field in rows.schema) or None
    )


def _sample_fraction() -> float:
    return min(SAMPLES_PER_TASK / ROWS_PER_TASK, 1.0)

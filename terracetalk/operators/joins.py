"""Join helpers for handling key skew and pruning scans when few keys match."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from heapq import nlargest
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ids are aggregated into log-scale bands. The 64-bit range spans fewer than 50,000 bands.
BANDS_PER_LOG_UNIT = 512
MAX_KEY_RANGES = 4


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate so that adaptive execution can split skewed partitions.

    Spark only splits a skewed join that reads both sides directly from a shuffle. If ``lookup``
    was just grouped by the join key, its partitioning is reused instead, and all rows of a hot
    key end up in one task. Rewriting its keys as ``greatest(key, key)`` prevents that reuse.
    Spark can still broadcast a side that its own size statistics show to be small.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return df.join(
        lookup.withColumns({key: F.greatest(key, key) for key in keys}), keys, how
    )


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Count ``df``, which must be narrow, and add a broadcast hint if it has at most ``max_rows``.

    A larger DataFrame is returned unchanged, leaving it to a shuffle join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def build_key_range_filter(lookup: DataFrame, key: str) -> Column:
    """Build a range predicate on the id ``key`` that keeps every row that could match ``lookup``.

    The predicate is pushed down to the scan. Ids tend to increase over time, so it skips most
    historical data when ``lookup`` is recent. The widest gaps between ids are excluded, so a few
    outliers do not defeat pruning. Computing the ranges eagerly scans one column of ``lookup``.
    """
    ranges, _ = compute_key_ranges(lookup, key)
    return in_ranges(key, ranges)


def compute_key_ranges(df: DataFrame, key: str) -> tuple[list[tuple[int, int]], int]:
    """Return a few ranges that cover the id column ``key``, and its non-null row count."""
    bands = df.filter(F.col(key).isNotNull()).groupBy(id_band(key, BANDS_PER_LOG_UNIT))
    band_stats = bands.agg(F.min(key), F.max(key), F.count("*")).collect()
    return merge_ranges(row[1:3] for row in band_stats), sum(
        row[3] for row in band_stats
    )


def id_band(key: str, bands_per_log_unit: int) -> Column:
    return F.floor(F.asinh(key) * bands_per_log_unit)


def merge_ranges(ranges: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """Merge ``ranges`` into at most :data:`MAX_KEY_RANGES` ranges, split at the widest gaps."""
    ranges = sorted(map(tuple, ranges))
    if not ranges:
        return []
    running_max = list(accumulate((high for _, high in ranges), max))
    gaps = [
        (high, low) for high, (low, _) in zip(running_max, ranges[1:]) if low > high + 1
    ]
    widest_gaps = sorted(
        nlargest(MAX_KEY_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [ranges[0][0], *chain(*widest_gaps), running_max[-1]]
    return list(zip(bounds[::2], bounds[1::2]))


def in_ranges(key: str, ranges: Iterable[tuple[int, int]]) -> Column:
    return reduce(
        operator.or_, (F.col(key).between(*bounds) for bounds in ranges), F.lit(False)
    )


def range_pruned_semi_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Semi-join ``df`` to ``lookup`` on the id ``key``, pruning the scan by key range."""
    pruned = df.filter(build_key_range_filter(lookup, key))
    return skew_aware_join(pruned, lookup.select(key).distinct(), key, "left_semi")

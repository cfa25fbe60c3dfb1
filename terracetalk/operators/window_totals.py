"""Compute exact totals for any number of overlapping windows, and their halves, with one join.

The timeline is split into slices at every window's start, midpoint and end, and mentions are
aggregated once per slice. Summing slices would double-count a tweet whose fetches date it in two of
them, so each of a tweet's slices also records the tweet's previous slice. A distinct count includes
a slice only if there is no previous slice within the range being counted.
"""

from collections.abc import Iterable
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terracetalk.functions.calendar import time_slice_index
from terracetalk.operators.dealing import repartition_by_keys, estimate_partitions
from terracetalk.operators.mentions import (
    DISTINCT_COUNTS,
    ROW_SUMS,
    collapse_fetches,
    get_entity_mentions,
    fetch_aggregates,
    compute_mention_totals,
    sums,
)
from terracetalk.schemas import WINDOW_BOUNDS
from terracetalk.sources.literals import create_literal_df
from terracetalk.sources.tables import Tables
from terracetalk.storage.scratch import store
from terracetalk.windows import TimeWindow

# Maps each half-window count to its (window half, source count column).
HALF_COUNTS = {
    "recent_mentions": ("recent", "total_mentions"),
    "historic_mentions": ("historic", "total_mentions"),
    "recent_positive": ("recent", "positive_mentions"),
    "historic_positive": ("historic", "positive_mentions"),
    "recent_negative": ("recent", "negative_mentions"),
    "historic_negative": ("historic", "negative_mentions"),
}
WINDOW_MEASURES = (*DISTINCT_COUNTS, *ROW_SUMS, *HALF_COUNTS)
SLICE_KEYS = ("entity_id", "slice", "previous_slice")

# The daily reports have four slices. Many more would make the pivoted rows too wide.
MAX_PIVOT_SLICES = 6
# During the window rollup, a row of slice totals uses the memory of about this many mention rows.
SLICE_ROW_WEIGHT = 2


def slice_tweets(tweets: DataFrame, slice_of_row: Column) -> DataFrame:
    """Aggregate fetches per tweet and ``slice``, and add the tweet's ``previous_slice``, if any."""
    previous = F.lag("slice").over(Window.partitionBy("tweet_id").orderBy("slice"))
    return collapse_fetches(tweets, slice=slice_of_row).withColumn(
        "previous_slice", previous
    )


def _slice_tweets_by_pivot(tweets: DataFrame, count: int) -> DataFrame:
    """Like :func:`slice_tweets`, but pivot slices to columns to shuffle once instead of twice."""
    aggregates, nonempty_slices, unpivoted_columns = _build_pivot_expressions(count)
    return (
        tweets.groupBy("tweet_id")
        .agg(*aggregates)
        .withColumn("slice", F.explode(nonempty_slices))
        .filter(F.col("slice").isNotNull())
        .select("tweet_id", "slice", *unpivoted_columns)
    )


@cache
def _build_pivot_expressions(
    count: int,
) -> tuple[tuple[Column, ...], Column, tuple[Column, ...]]:
    """Return the pivot aggregates, a tweet's non-empty slices and the unpivot expressions."""
    indices, current = range(count), F.col("slice")
    slice_aggs = [fetch_aggregates(current == i) for i in indices]
    pivoted = (
        agg.alias(f"{name}_{i}") for i in indices for name, agg in slice_aggs[i].items()
    )
    nonempty = [F.when(F.col(f"mention_rows_{i}") > 0, i) for i in indices]
    previous = F.coalesce(
        *(F.when(current > i, nonempty[i]) for i in reversed(indices))
    )
    unpivoted = (
        F.coalesce(
            *(F.when(current == i, F.col(f"{name}_{i}")) for i in indices)
        ).alias(name)
        for name in slice_aggs[0]
    )
    return (
        tuple(pivoted),
        F.array(*nonempty),
        (*unpivoted, previous.alias("previous_slice")),
    )


def _count_from(count: str, first_slice: Column, in_range: Column) -> Column:
    is_first_occurrence = F.col("previous_slice").isNull() | (
        F.col("previous_slice") < first_slice
    )
    return F.sum(F.when(in_range & is_first_occurrence, F.col(count)).otherwise(0))


def distinct_counts(count_columns: Iterable[str], first_slice: Column) -> list[Column]:
    """Return aggregates that roll per-slice ``count_columns`` up to a window's distinct counts."""
    return [
        _count_from(name, first_slice, F.lit(True)).alias(name)
        for name in count_columns
    ]


def half_counts(first_slice: Column, first_recent_slice: Column) -> list[Column]:
    """Return aggregates that roll per-slice counts up to a window's :data:`HALF_COUNTS`."""
    is_recent = F.col("slice") >= first_recent_slice
    halves = {
        "recent": (first_recent_slice, is_recent),
        "historic": (first_slice, ~is_recent),
    }
    return [
        _count_from(count, *halves[half]).alias(name)
        for name, (half, count) in HALF_COUNTS.items()
    ]


@cache
def _window_measures() -> tuple[Column, ...]:
    first_slice = F.col("first_slice")
    first_recent_slice = F.col("first_recent_slice")
    counts = distinct_counts(DISTINCT_COUNTS, first_slice)
    return *counts, *sums(ROW_SUMS), *half_counts(first_slice, first_recent_slice)


class WindowSet:
    """Report windows and the time slices defined by their edges and any ``extra_edges``."""

    def __init__(
        self, windows: Iterable[TimeWindow], extra_edges: Iterable[datetime] = ()
    ) -> None:
        self.windows = sorted(set(windows))
        edges = {edge for w in self.windows for edge in (w.start, w.midpoint, w.end)}
        self.edges = sorted(edges.union(extra_edges))

    def slice_tweets(self, tweets: DataFrame) -> DataFrame:
        """Apply :func:`slice_tweets` to tweets that are already filtered to these windows."""
        starts = self.edges[:-1]
        slice_index = time_slice_index(F.col("tweet_date"), starts)
        if 0 < len(starts) <= MAX_PIVOT_SLICES:
            return _slice_tweets_by_pivot(
                tweets.withColumn("slice", slice_index), len(starts)
            )
        return slice_tweets(tweets, slice_index)

    def mentions(self, tables: Tables) -> DataFrame:
        """Return the weighted mention rows in these windows, with their :data:`SLICE_KEYS`."""
        filtered_tables = tables.during(*self.spans())
        return get_entity_mentions(
            filtered_tables, filtered_tables.tweets, self.slice_tweets
        )

    def add_up(self, slice_totals: DataFrame, *extra_keys: str) -> DataFrame:
        """Roll totals by :data:`SLICE_KEYS` up to :data:`WINDOW_MEASURES` by window and entity."""
        joined = slice_totals.join(self._coverage(slice_totals.sparkSession), "slice")
        return joined.groupBy(*WINDOW_BOUNDS, "entity_id", *extra_keys).agg(
            *_window_measures()
        )

    def spans(self) -> list[TimeWindow]:
        """Return the windows, merging any that are adjacent or overlapping."""
        merged: list[TimeWindow] = []
        for window in self.windows:
            if merged and window.start <= merged[-1].end:
                merged[-1] = TimeWindow(
                    merged[-1].start, max(merged[-1].end, window.end)
                )
            else:
                merged.append(window)
        return merged

    def _coverage(self, spark: SparkSession) -> DataFrame:
        """Build a lookup table with one row for each slice of each window."""
        edge_index = {edge: index for index, edge in enumerate(self.edges)}
        return create_literal_df(
            spark,
            (
                (index, w.start, w.end, edge_index[w.start], edge_index[w.midpoint])
                for w in self.windows
                for index in range(edge_index[w.start], edge_index[w.end])
            ),
            "slice int, window_start_utc timestamp, window_end_utc timestamp, "
            "first_slice int, first_recent_slice int",
        )


class SliceTotals:
    """Mention totals for many windows, pre-aggregated by :data:`SLICE_KEYS` and materialized."""

    def __init__(self, tables: Tables, windows: Iterable[TimeWindow]) -> None:
        window_set = WindowSet(windows)
        self._edges = window_set.edges
        self._rows = store(
            compute_mention_totals(window_set.mentions(tables), *SLICE_KEYS)
        )

    def of(self, windows: Iterable[TimeWindow]) -> DataFrame:
        """Return the :func:`compute_window_totals` result for one or more of the stored windows.

        Rows are partitioned by entity before being replicated for every window that covers them,
        so the replicated rows are never shuffled.
        """
        window_set = WindowSet(windows, self._edges)
        spans = window_set.spans()
        first_slice, end_slice = map(self._edges.index, (spans[0].start, spans[-1].end))
        rows = self._rows.filter(F.col("slice").between(first_slice, end_slice - 1))
        if n_partitions := estimate_partitions(
            rows.sparkSession, SLICE_ROW_WEIGHT * rows.count()
        ):
            return window_set.add_up(
                repartition_by_keys(rows, n_partitions, "entity_id")
            )
        return window_set.add_up(rows.repartition("entity_id"))


def compute_window_totals(tables: Tables, windows: Iterable[TimeWindow]) -> DataFrame:
    """Compute the :data:`WINDOW_MEASURES` for each window and each entity mentioned in it."""
    window_set = WindowSet(windows)
    if len(window_set.edges) - 1 > MAX_PIVOT_SLICES:
        return SliceTotals(tables, window_set.windows).of(window_set.windows)
    return window_set.add_up(
        compute_mention_totals(window_set.mentions(tables), *SLICE_KEYS)
    )

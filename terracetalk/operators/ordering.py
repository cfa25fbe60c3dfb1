"""Row numbering and ranking without sorting a whole table or group in a single task."""

from collections.abc import Sequence
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terracetalk.functions.calendar import utc_date
from terracetalk.operators.dealing import salted_join
from terracetalk.sources.literals import create_literal_df
from terracetalk.storage.scratch import materialize

# Maps each running aggregate to (aggregate function, function that merges two partial results).
_RUNNING_AGGREGATES = {
    "sum": (F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)),
    "max": (F.max, F.greatest),
    "min": (F.min, F.least),
}


def with_position(
    df: DataFrame, order: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add a global, 1-based row number in the given order.

    Rows are range-partitioned and numbered within each partition; only partition statistics are
    collected. The checkpoint fixes the range boundaries, which Spark would resample on each use.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = create_literal_df(
        df.sparkSession,
        [
            (partition_id, start - min_id)
            for (partition_id, min_id, _), start in zip(partition_stats, starts)
        ],
        "_range int, _offset long",
    )
    position = F.col("_serial") + F.col("_offset")
    return sorted_df.join(offsets, "_range").select(
        *df.columns, position.alias(output_col)
    )


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    score: Column,
    output_col: str,
    weight_col: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add a rank: 1 plus the count, or total weight, of the group's rows with a higher ``score``.

    The window runs over each group's distinct scores rather than its rows, so this suits
    low-cardinality scores such as counts. The group columns and score must be non-null. ``df`` is
    read twice. If ``tasks`` is set, it is also sampled to salt frequent scores across partitions.
    """
    scored = df.withColumn("_score", score)
    score_window = Window.partitionBy(*group_cols).orderBy(F.desc("_score"))
    ranks = (
        scored.groupBy(*group_cols, "_score")
        .agg((F.sum(weight_col) if weight_col else F.count("*")).alias("_ties"))
        .withColumn(output_col, F.sum("_ties").over(score_window) - F.col("_ties") + 1)
    )
    ranked = salted_join(scored, ranks, tasks, [*group_cols, "_score"], df.columns)
    return ranked.select(*df.columns, output_col)


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their ``position``.

    Spark also applies the limit before the shuffle, so each task emits up to ``n`` rows per group.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    top_rows = df.withColumn("position", position).filter(F.col("position") <= n)
    return top_rows.withColumn("position", F.col("position").cast("long"))


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    how: Literal["sum", "max", "min"],
    latest_first: bool = False,
    **values: Column,
) -> DataFrame:
    """Add ``values`` aggregated over the group's earlier rows, or later ones if ``latest_first``.

    One window runs within each day and another across days, so no task processes a group's full
    history. Over an empty frame, a sum is 0 and the others are null. ``group_cols`` and
    ``time_col`` must be non-null and together uniquely identify a row. ``df`` is read twice.
    """
    aggregate, combine = _RUNNING_AGGREGATES[how]
    direction = F.desc if latest_first else F.asc
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    daily_window = preceding_frame.partitionBy(*group_cols).orderBy(direction("_day"))
    intraday_window = preceding_frame.partitionBy(*group_cols, "_day").orderBy(
        direction(time_col)
    )
    with_day = df.withColumn("_day", utc_date(time_col))
    opening_totals = (
        with_day.groupBy(*group_cols, "_day")
        .agg(*(aggregate(value).alias(name) for name, value in values.items()))
        .withColumns({name: aggregate(name).over(daily_window) for name in values})
    )
    totals = {
        name: combine(name, aggregate(v).over(intraday_window))
        for name, v in values.items()
    }
    return (
        with_day.join(opening_totals, [*group_cols, "_day"])
        .withColumns(totals)
        .select(*df.columns, *values)
    )

"""Detect and repair daily partitions where a mirror has drifted from its source.

An incremental sync reads only new ingestion timestamps, so it misses in-place updates, deletes and
rows backdated to before the mirror's watermark. A repair compares checksums per table and day,
which avoids shuffling the rows themselves, and reloads only the partitions that differ.
"""

import operator
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.concurrency import run_concurrently
from terracetalk.functions.calendar import utc_date
from terracetalk.jobs.tombstones import apply_tombstones
from terracetalk.schemas import FACT_TABLES
from terracetalk.sources.mirror import PARTITION_TIME_COLUMNS, Mirror, Segment
from terracetalk.sources.partitions import NULL_PARTITION
from terracetalk.sources.tables import Source, SourceError, open_tables
from terracetalk.storage.scratch import working_tables
from terracetalk.windows import DAY, calendar_days_window

# Partition dates of one table. ``None`` represents the partition of undated rows.
Days = set[date | None]


def repair_mirror(
    spark: SparkSession, source: Source, mirror_dir: str, from_day: date | None = None
) -> DataFrame:
    """Reconcile a mirror's tweets, links and sentiments with the source, up to its watermark.

    Returns one row per repaired ``relation`` and ``row_day``, with the new ``row_count``,
    ``restored_rows`` (missing from the mirror) and ``withdrawn_rows`` (missing from the source).
    An updated row counts as one of each, and duplicates are counted individually. Erased tweets
    stay erased. All repairs are published as one version; nothing is published if nothing differs.

    If ``from_day`` is set, earlier days and undated tweets are neither read nor changed. Set it
    when the source purges old rows that the mirror should retain.
    """
    before = Mirror.latest(spark, mirror_dir)
    if not before.version:
        raise SourceError(f"{mirror_dir} is not a mirror")
    tables = open_tables(spark, source).as_known_at(before.mark)
    tables.verify(FACT_TABLES, stamped=True)
    facts, mirror_subset = {
        table: tables.declared(table) for table in FACT_TABLES
    }, before
    if from_day is not None:
        start = F.lit(calendar_days_window(from_day, from_day).start)
        facts = {
            table: df.filter(F.col(PARTITION_TIME_COLUMNS[table]) >= start)
            for table, df in facts.items()
        }
        recent_segments = [
            s for s in before.pieces if (_partition_date(s) or date.min) >= from_day
        ]
        mirror_subset = replace(before, pieces=recent_segments)

    with working_tables(spark):
        expected = apply_tombstones(before, facts)
        checks = {
            t: partial(_find_drifted_days, t, expected[t], mirror_subset.read(spark, t))
            for t in facts
        }
        drifted_days = {
            table: future.result()
            for table, future in run_concurrently(spark, checks).items()
        }
        updates = {table: df for table, df in expected.items() if table not in facts}
        updates |= {
            t: expected[t].filter(_build_days_filter(t, days))
            for t, days in drifted_days.items()
            if days
        }
        old = _filter_to_days(before, drifted_days)
        after = (
            before.publish(spark, updates, old.pieces, before.mark)
            if updates
            else before
        )
    new = _filter_to_days(after, drifted_days)
    changes = (
        _summarize_changes(table, old.read(spark, table), new.read(spark, table))
        for table in facts
    )
    return reduce(DataFrame.union, changes)


def _partition_date(segment: Segment) -> date | None:
    return None if segment.day == NULL_PARTITION else date.fromisoformat(segment.day)


def _filter_to_days(mirror: Mirror, days_by_table: dict[str, Days]) -> Mirror:
    return replace(
        mirror,
        pieces=[
            s
            for s in mirror.pieces
            if _partition_date(s) in days_by_table.get(s.table, ())
        ],
    )


def _union_with_sign(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return old_df.withColumn("sign", F.lit(-1)).union(
        new_df.withColumn("sign", F.lit(1))
    )


def _find_drifted_days(table: str, due: DataFrame, stored: DataFrame) -> Days:
    # xxhash64 skips nulls, so hash the null flags too to detect a value moving to a null column.
    row_hash = F.xxhash64(*due.columns, *map(F.isnull, due.columns)).cast(
        "decimal(20, 0)"
    )
    by_day = _union_with_sign(stored, due).groupBy(
        utc_date(PARTITION_TIME_COLUMNS[table]).alias("day")
    )
    checksum_diffs = by_day.agg(F.sum(F.col("sign") * row_hash).alias("balance"))
    return {row.day for row in checksum_diffs.filter("balance != 0").collect()}


def _build_days_filter(table: str, days: Days) -> Column:
    """Build a pushdown predicate with one timestamp range per run of consecutive days."""
    time_col = F.col(PARTITION_TIME_COLUMNS[table])
    sorted_days = sorted(days - {None})
    starts, ends = (
        [day for day in sorted_days if day + step not in days] for step in (-DAY, DAY)
    )
    range_filters = (
        calendar_days_window(*bounds).covers(PARTITION_TIME_COLUMNS[table])
        for bounds in zip(starts, ends, strict=True)
    )
    return reduce(
        operator.or_, range_filters, time_col.isNull() if None in days else F.lit(False)
    )


def _summarize_changes(table: str, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    count_delta = F.col("gained")
    return (
        _union_with_sign(old_df, new_df)
        .groupBy(*old_df.columns)
        .agg(
            F.count_if(F.col("sign") > 0).alias("copies"), F.sum("sign").alias("gained")
        )
        .groupBy(
            F.lit(table).alias("relation"),
            utc_date(PARTITION_TIME_COLUMNS[table]).alias("row_day"),
        )
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(F.greatest(count_delta, F.lit(0))).alias("restored_rows"),
            F.sum(F.greatest(-count_delta, F.lit(0))).alias("withdrawn_rows"),
        )
    )

"""Partition pruning and deduplication for batches with late or redelivered rows."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terracetalk.functions.calendar import shift_timestamp, utc_date
from terracetalk.storage.versioned import VersionedTable
from terracetalk.windows import from_micros


def days_within(df: DataFrame, ts_col: Column, tolerance: timedelta) -> list[date]:
    """Return the UTC dates within ``tolerance`` of any ``ts_col`` value in ``df``."""
    days = F.sequence(
        utc_date(shift_timestamp(ts_col, -tolerance)),
        utc_date(shift_timestamp(ts_col, tolerance)),
    )
    return [day for (day,) in df.select(F.explode(days)).distinct().collect()]


def deduplicate_batch(
    batch_df: DataFrame, target: VersionedTable, ts_col: str
) -> DataFrame:
    """Return the distinct rows of ``batch_df`` not yet in ``target``, comparing all its columns.

    Duplicates share their ``ts_col`` value, so only stored rows in the batch's time range are read.
    Unlike ``dropDuplicates`` without a watermark, this keeps no unbounded state on the executors,
    and heavily duplicated rows are combined map-side before the shuffle.
    """
    if not target.partitions:
        return batch_df.distinct()
    min_micros, max_micros = batch_df.agg(
        F.min(F.unix_micros(ts_col)), F.max(F.unix_micros(ts_col))
    ).first()
    if min_micros is None:
        return batch_df
    in_range = F.col(ts_col).between(
        F.lit(from_micros(min_micros)), F.lit(from_micros(max_micros))
    )
    dedup_key = F.struct(*target.schema.names).alias("identity")
    existing_df = (
        target.read(target.partitions_of(batch_df)).filter(in_range).select(dedup_key)
    )
    distinct_df = batch_df.distinct().select("*", dedup_key)
    return distinct_df.join(existing_df, "identity", "left_anti").drop("identity")

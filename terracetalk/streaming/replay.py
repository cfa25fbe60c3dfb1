"""Replay of historical data through a streaming job in arrival order."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.functions.calendar import period_number, time_slice_index
from terracetalk.schemas import ARRIVAL_TIME_COLUMNS, SOURCE_SCHEMAS
from terracetalk.sources.parquet import ParquetFolder
from terracetalk.sources.tables import (
    Source,
    Tables,
    join_columns,
    open_tables,
    with_join_aliases,
)
from terracetalk.storage.files import COMPRESSION
from terracetalk.storage.scratch import new_scratch_path, store
from terracetalk.streaming.job import StreamJob
from terracetalk.windows import EPOCH, HOUR, from_micros

# Target batch size, in rows per cluster core.
LOAD_ROWS_PER_CORE = 2_000_000

_QUEUE = "queue"
_LANDING = ParquetFolder("landing")
_LOAD = "load"


def replay(
    job_type: type[StreamJob],
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    load_rows: int | None = None,
    **job_kwargs: object,
) -> DataFrame:
    """Stream the source's full history through a job and return the job's final result.

    Unprocessed rows are queued, split by arrival time into loads of about ``load_rows`` rows, and
    moved to the landing folder one load at a time. A rerun on the same ``output_dir`` first drains
    the existing queue and then ingests any rows added to the source.
    ``job_kwargs`` are passed to the job's constructor.
    """
    tables = open_tables(spark, source)
    job = job_type(
        tables, output_dir or new_scratch_path(spark, job_type.__name__), **job_kwargs
    )
    tables.verify(job.streamed, stamped=True)
    _drain_queue(job)
    _enqueue_new_rows(
        job, load_rows or LOAD_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    _drain_queue(job)
    return job.final_result()


def _enqueue_new_rows(job: StreamJob, load_rows: int) -> None:
    """Write each table's new rows in one pass, then enqueue them all atomically."""
    new_data = Tables(
        job.spark, frames={table: _find_new_rows(job, table) for table in job.streamed}
    )
    arrivals_df = new_data.arrivals(job.streamed)
    num_loads = math.ceil(arrivals_df.count() / load_rows)
    if not num_loads:
        return
    quantiles = arrivals_df.approxQuantile(
        "micros", [i / num_loads for i in range(num_loads)], 0.1 / num_loads
    )
    start_times = sorted({from_micros(int(quantile)) for quantile in quantiles})
    with job.folder.workspace() as workspace:
        for table in job.streamed:
            load_id = F.format_string(
                "%06d",
                time_slice_index(F.col(ARRIVAL_TIME_COLUMNS[table]), start_times),
            )
            writer = (
                new_data.read(table).withColumn(_LOAD, load_id).write.partitionBy(_LOAD)
            )
            writer.parquet(
                job.folder / f"{workspace}/rows/{table}", compression=COMPRESSION
            )
        job.folder.rename(
            f"{workspace}/rows", f"{_QUEUE}/{len(job.folder.names(_QUEUE)):06d}"
        )


def _drain_queue(job: StreamJob) -> None:
    """Move each remaining load of the latest queue entry to the landing folder and process it."""
    for entry in job.folder.names(_QUEUE)[-1:]:
        queued = {
            table: job.folder.names(f"{_QUEUE}/{entry}/{table}")
            for table in job.streamed
        }
        loads = sorted(
            {n for names in queued.values() for n in names if n.startswith(_LOAD)}
        )
        # Run even with no loads left: a previous run may have landed its last one but not stored it.
        for load in loads or [None]:
            for table in (table for table, names in queued.items() if load in names):
                target = f"{_LANDING.location(table)}/{entry}/{load}"
                job.folder.rename(f"{_QUEUE}/{entry}/{table}/{load}", target)
            job.catch_up(job.folder / _LANDING.path, recursiveFileLookup="true")


def _find_new_rows(job: StreamJob, table: str) -> DataFrame:
    """Return the source rows that are not yet in the landing folder, preserving duplicates.

    Rows are compared only in hourly buckets whose checksums differ. An updated row counts as new.
    Rows that have already landed may since have been deleted from the source.
    """
    schema = SOURCE_SCHEMAS[table]
    ts_col = ARRIVAL_TIME_COLUMNS[table]
    source_df = with_join_aliases(table, job.at_rest.read(table))
    source_df = source_df.select(*join_columns(table)).toDF(*schema.names)
    if not job.folder.exists(_LANDING.location(table)):
        return source_df
    path = job.folder / _LANDING.location(table)
    landed_df = job.spark.read.schema(schema).parquet(path, recursiveFileLookup=True)
    hour = period_number(ts_col, HOUR)
    # Hash functions skip nulls, so add null flags to detect a value moving to a null column.
    hash_cols = [*schema.names, *map(F.isnull, schema.names)]
    checksum_aggs = (
        F.count("*"),
        F.sum(F.hash(*hash_cols)),
        F.bit_xor(F.xxhash64(*hash_cols)),
    )
    source_checksums_df, landed_checksums_df = (
        df.groupBy(hour.alias("hour")).agg(*checksum_aggs)
        for df in (source_df, landed_df)
    )
    changed_hours = [
        row.hour
        for row in source_checksums_df.subtract(landed_checksums_df).dropna().collect()
    ]
    if not changed_hours:
        return source_df.limit(0)
    in_changed_hour = hour.isin(changed_hours) & (
        F.col(ts_col) >= F.lit(EPOCH + min(changed_hours) * HOUR)
    )
    return store(
        source_df.filter(in_changed_hour).exceptAll(landed_df.filter(in_changed_hour))
    )

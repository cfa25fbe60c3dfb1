"""Write a bucketed copy of the source, so later reports avoid repeating the same shuffles."""

import json
import logging
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from terracetalk.concurrency import run_concurrently
from terracetalk.jobs.extract import describe_tables
from terracetalk.operators.dealing import estimate_partitions
from terracetalk.schemas import FACT_TABLES, LINEUPS, LINKS, MENTION_TABLES
from terracetalk.sources.buckets import LAYOUT_FILE, write_table
from terracetalk.sources.tables import Source, open_tables
from terracetalk.storage.files import Folder
from terracetalk.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000


def bucketed_source_copy(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Copy the four source tables, plus lineups if present, and return a summary of the copy.

    ``output_dir`` can then be used as a source; see :mod:`terracetalk.sources.buckets`. By default,
    ``buckets`` is derived from the number of links. The layout file is written last and commits the
    copy, so an interrupted run can be safely retried. A completed copy is not overwritten.
    """
    folder = Folder(spark, output_dir or new_scratch_path(spark, "bucketed"))
    if not folder.exists(LAYOUT_FILE):
        tables = open_tables(spark, source)
        tables.verify(MENTION_TABLES)
        buckets = buckets or _choose_bucket_count(tables.read(LINKS))
        write_tasks = {
            table: partial(write_table, tables.declared(table), folder, table, buckets)
            for table in (*MENTION_TABLES, *filter(tables.has, [LINEUPS]))
        }
        layout = {
            table: future.result()
            for table, future in run_concurrently(spark, write_tasks).items()
        }
        for table in (table for table in FACT_TABLES if not layout[table].buckets):
            log.warning(
                "one key would crowd a bucket of %s, so it is stored plainly", table
            )
        folder.write_text(LAYOUT_FILE, json.dumps(layout, default=asdict))
    return describe_tables(open_tables(spark, folder.path))


def _choose_bucket_count(links: DataFrame) -> int:
    """Size buckets to fit in one task, since downstream joins process a whole bucket per task."""
    spark = links.sparkSession
    num_partitions = (
        estimate_partitions(spark, links.count())
        or spark.sparkContext.defaultParallelism
    )
    return min(num_partitions, MAX_BUCKETS)

"""Incrementally load a directory of published reports into a single typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from terracetalk.schemas import NAMED_REPORT_SCHEMA
from terracetalk.storage.report_files import read_report_archive
from terracetalk.storage.scratch import new_scratch_path
from terracetalk.storage.versioned import VersionedTable

ARCHIVE_SCHEMA = StructType([StructField("run_id", StringType()), *NAMED_REPORT_SCHEMA])


def load_report_archive(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new reports from ``archive_dir`` to the table, and return its contents.

    The table is partitioned by report and run ID. Files that are already loaded are not read again.
    """
    partition_key = F.concat_ws("_", "report", "run_id")
    path = output_dir or new_scratch_path(spark, "report-archive")
    table = VersionedTable(spark, path, ARCHIVE_SCHEMA, partition_key)
    table.append(
        read_report_archive(spark, archive_dir).filter(
            ~partition_key.isin(table.partitions)
        )
    )
    return table.read()

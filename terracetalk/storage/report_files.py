"""Write CSV reports and read them back from an archive.

A report is a ``{report}_{run_id}`` directory of part files, each with a header. Reading the parts
in file name order preserves the row order. A report is committed once its success marker exists;
see :mod:`terracetalk.storage.publishing`.
"""

import logging
import re
from collections.abc import Callable
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.schemas import REPORT_COLUMNS, REPORT_SCHEMA
from terracetalk.sources.literals import create_literal_df
from terracetalk.storage.files import Folder
from terracetalk.storage.publishing import (
    SUCCESS_MARKER,
    is_published,
    publish,
    read_marker,
)
from terracetalk.windows import as_utc

log = logging.getLogger(__name__)

RUN_ID_FORMAT = "%Y%m%d_%H%M%S"

# Standard CSV for pandas and spreadsheets: quotes are doubled and whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ssxxx",
    "timeZone": "UTC",
}

_REPORT_FOLDER = re.compile(r"(.+)_(\d{8}_\d{6})")
_COUNT_FIELDS = ("row_count", "team_count", "zero_rows")
# Matches a part file in a report directory, or a single-file report.
_REPORT_FILE = r"/([^/]+)_(\d{8}_\d{6})(?:/part-[^/]*)?\.csv$"


def format_run_id(run_time: datetime) -> str:
    """Format ``run_time`` as a run id, in UTC."""
    return as_utc(run_time).strftime(RUN_ID_FORMAT)


def write_report_csv(
    ordered_rows: DataFrame,
    folder: Folder,
    name: str,
    describe: Callable[[], dict] = dict,
) -> dict:
    """Publish the report columns to subdirectory ``name``; ``describe`` returns marker metadata."""
    writer = (
        ordered_rows.select(*REPORT_COLUMNS).write.format("csv").options(**CSV_DIALECT)
    )
    return publish(writer, folder, name, describe)


def read_report_ledger(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row per report, with its ``finished`` status and the counts from its marker.

    No part files are read. Counts are null for uncommitted reports.
    """
    folder, rows = Folder(spark, output_dir), []
    for match in filter(None, map(_REPORT_FOLDER.fullmatch, folder.names())):
        is_committed = is_published(folder, match[0])
        marker = read_marker(folder, match[0]) if is_committed else {}
        rows.append((match[2], match[1], is_committed, *map(marker.get, _COUNT_FIELDS)))
    counts_ddl = ", ".join(f"{name} long" for name in _COUNT_FIELDS)
    return create_literal_df(
        spark, rows, f"run_id string, report string, finished boolean, {counts_ddl}"
    )


def read_report_archive(spark: SparkSession, archive_dir: str | list[str]) -> DataFrame:
    """Read all reports under ``archive_dir``, parsing ``run_id`` and ``report`` from their paths.

    Unrelated files and uncommitted reports are skipped without being read. A header mismatch or
    malformed record raises an error.
    """
    path = F.col("_metadata.file_path")
    csv_df = (
        spark.read.schema(REPORT_SCHEMA)
        .options(**CSV_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST")
        .csv(archive_dir, recursiveFileLookup=True, pathGlobFilter="*.csv")
    )
    is_committed = ~F.col("_metadata.file_name").isin(_find_uncommitted_parts(csv_df))
    return csv_df.where(path.rlike(_REPORT_FILE) & is_committed).select(
        F.regexp_extract(path, _REPORT_FILE, 2).alias("run_id"),
        F.regexp_extract(path, _REPORT_FILE, 1).alias("report"),
        *REPORT_COLUMNS,
    )


def _find_uncommitted_parts(df: DataFrame) -> list[str]:
    """List part file names in directories with no success marker. Spark makes the names unique."""
    parts = [
        path.rsplit("/", 1) for path in df.inputFiles() if re.search(_REPORT_FILE, path)
    ]
    folders = {folder for folder, name in parts if name.startswith("part-")}
    uncommitted = {
        f
        for f in folders
        if not Folder(df.sparkSession, unquote(f)).exists(SUCCESS_MARKER)
    }
    for folder in sorted(uncommitted):
        log.warning("%s is skipped, because it is not finished", folder)
    return [name for folder, name in parts if folder in uncommitted]

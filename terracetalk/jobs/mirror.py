"""Incrementally sync a mirror of the source and run the daily job against it."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from terracetalk.jobs.daily import daily_report_run
from terracetalk.jobs.rosters import LineupPaths
from terracetalk.jobs.tombstones import apply_tombstones
from terracetalk.schemas import FACT_TABLES, LINEUPS, MENTION_TABLES
from terracetalk.sources.literals import create_literal_df
from terracetalk.sources.mirror import TOMBSTONES, Mirror
from terracetalk.sources.tables import Source, SourceError, open_tables
from terracetalk.storage.scratch import new_scratch_path, working_tables
from terracetalk.windows import CUTOFF_HOUR, as_utc

log = logging.getLogger(__name__)

SYNC_COLUMNS = """
    mark_utc timestamp, relation string, row_day date,
    row_count long, added_rows long, id_count long, max_id long
"""


def sync_mirror(
    spark: SparkSession, source: Source, mirror_dir: str, mark: datetime
) -> Mirror:
    """Sync a mirror to the watermark ``mark`` if it is behind, and return its latest version.

    Only tweets, links and sentiments ingested since the previous watermark are fetched, and they
    are stored unmodified. Entities are fully refreshed, as are lineups if the source has them. An
    interrupted sync leaves the previous version intact, and the next sync catches up. Rows of
    tweets erased from the mirror are excluded.

    Backdated rows and in-place updates are detected only by :mod:`terracetalk.jobs.repair`. A
    watermark that the source database has not yet reached is rejected.
    """
    mirror = Mirror.latest(spark, mirror_dir)
    mark = as_utc(mark)
    if mirror.mark is not None and mark <= mirror.mark:
        return mirror
    tables = open_tables(spark, source)
    tables.verify(MENTION_TABLES, stamped=True)
    if tables.reached_mark(mark) < mark:
        raise SourceError(
            f"rows stamped before {mark} may still arrive, and would be missed"
        )
    synced_tables = (*MENTION_TABLES, *filter(tables.has, [LINEUPS]))
    if stale_tables := set(mirror.tables).difference(
        synced_tables, TOMBSTONES.values()
    ):
        log.warning(
            "the source no longer has %s, so the earlier copy stays",
            ", ".join(stale_tables),
        )
    increment = tables.as_known_at(mark, since=mirror.mark)
    replaced_segments = (
        s
        for s in mirror.pieces
        if s.table in synced_tables and s.table not in FACT_TABLES
    )
    with working_tables(spark):
        updates = apply_tombstones(
            mirror, {table: increment.declared(table) for table in synced_tables}
        )
        return mirror.publish(spark, updates, replaced_segments, mark)


def source_mirror_sync(
    spark: SparkSession,
    source: Source,
    marks: Sequence[datetime],
    output_dir: str | None = None,
) -> DataFrame:
    """Sync a mirror to each watermark in ``marks`` in order and return statistics for each sync.

    Returns one row per watermark, table and day, with the row count, added row count, distinct id
    count and max id. A watermark that the mirror skipped over produces no rows.
    """
    path = output_dir or new_scratch_path(spark, "mirror")
    marks = sorted(set(map(as_utc, marks)))
    tables, rows = open_tables(spark, source), []
    for watermark in marks:
        sync_mirror(spark, tables, path, watermark)
    after = Mirror.latest(spark, path)
    while marks and after.version and after.mark >= marks[0]:
        before = after.at_version(spark, after.version - 1)
        if after.mark in marks and after.mark != before.mark:
            rows += _build_sync_stats(before, after)
        after = before
    return create_literal_df(spark, rows, SYNC_COLUMNS)


def mirrored_report_run(
    spark: SparkSession,
    source: Source,
    as_of: datetime | None = None,
    cutoff_hour: int = CUTOFF_HOUR,
    mirror_dir: str | None = None,
    output_dir: str | None = None,
    lineup_paths: LineupPaths = None,
) -> DataFrame:
    """Sync a mirror to ``as_of``, run the daily job against it, and return the report rows.

    When run daily, this reads one day of new rows from the source instead of up to two weeks.
    """
    as_of = as_of or datetime.now(UTC)
    path = mirror_dir or new_scratch_path(spark, "mirror")
    tables = open_tables(spark, source)
    mirror = sync_mirror(spark, tables, path, tables.reached_mark(as_of))
    return daily_report_run(spark, mirror, as_of, cutoff_hour, output_dir, lineup_paths)


def _build_sync_stats(before: Mirror, after: Mirror) -> list[tuple]:
    previous_counts = {
        (stats.table, stats.day): stats.row_count for stats in before.days
    }
    rows = []
    for stats in (stats for stats in after.days if stats.table in MENTION_TABLES):
        added_rows = stats.row_count - previous_counts.get((stats.table, stats.day), 0)
        metrics = stats.row_count, added_rows, stats.id_count, stats.max_id
        rows.append((after.mark, stats.table, stats.row_day, *metrics))
    return rows

"""Erase tweets from a mirror and correct the stored reports that included them.

An erasure first checkpoints every planned change in its own directory. Only then does it update
the reports and the mirror, each in a single idempotent commit, so the job can be interrupted at
any point and safely rerun.
"""

import json
import logging
from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.functions.labels import has_negative_counter
from terracetalk.jobs.backfill import backfill_table, partition_of, stored_specs
from terracetalk.jobs.tombstones import new_tombstones
from terracetalk.operators.joins import skew_aware_join, broadcast_if_small
from terracetalk.operators.reduction import prefilter_by_keys, prefiltered_semi_join
from terracetalk.operators.window_totals import compute_window_totals
from terracetalk.plans.reports import score_totals
from terracetalk.schemas import (
    ACTIVITY_COUNTS,
    FACT_TABLES,
    INTEREST_COLUMNS,
    LINKS,
    FOREIGN_KEYS,
    SENTIMENTS,
    TWEETS,
    WINDOW_BOUNDS,
)
from terracetalk.sources.mirror import Mirror, Segment
from terracetalk.sources.tables import Source, SourceError, open_tables
from terracetalk.storage.files import Folder
from terracetalk.storage.publishing import read_or_compute
from terracetalk.storage.scratch import store, working_tables

log = logging.getLogger(__name__)

CHANGE_LOG = "change_log"
SUMMARY = "summary.json"

_KEYS = ["report", "window_end_utc", "entity_id"]
_METRIC_COLUMNS = (*ACTIVITY_COUNTS, "avg_confidence", *INTEREST_COLUMNS, "hype_score")
_CHANGE_LOG_METRICS = (
    "total_mentions",
    "total_engagement",
    "interest_rate",
    "hype_score",
)


def erase_tweets(
    spark: SparkSession,
    tweet_ids: DataFrame,
    mirror_dir: str,
    reports_dir: str,
    output_dir: str,
) -> DataFrame:
    """Erase each ``tweet_id``, cascading to its links and sentiments, and return the change log.

    Null, duplicate and unknown ids are allowed. ``reports_dir`` contains backfilled reports. Rows
    that included an erased tweet are recomputed, or deleted if no mentions remain; other reports
    are unchanged. The change log records each affected row's old and new metrics.

    ``output_dir`` must be unique to this erasure. The job writes ``change_log`` there and, as its
    last step, a ``summary.json`` with ``erased_rows`` per table. Rerunning with the same directory
    resumes an interrupted erasure with its original ids, and is a no-op for a completed one.
    Complete each erasure before starting the next.

    Mirror segments that contained erased rows are replaced. The library only deletes files written
    by the same process, so older ones are listed in the summary as ``folders_to_delete``. Until
    those are deleted, erased rows remain on disk but are invisible to mirror readers. The mirror
    keeps tombstones for the erased ids, so a later sync or repair cannot restore the tweets.
    """
    folder = Folder(spark, output_dir)
    if not folder.exists(SUMMARY):
        with working_tables(spark):
            summary = _Erasure(tweet_ids, mirror_dir, reports_dir, folder).carry_out()
        folder.write_text(SUMMARY, json.dumps(summary, indent=2))
        if summary["folders_to_delete"]:
            log.warning(
                "erased rows remain on disk in the folders listed in %s",
                folder / SUMMARY,
            )
    return spark.read.parquet(folder / CHANGE_LOG)


def invalid_or_deleted_tweets(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ``tweet_id`` with a negative counter in any row, or with orphaned links."""
    tables = open_tables(spark, source)
    linked_ids = tables.links.select("tweet_id").dropna().distinct()
    # Deduplicate both sides before the join to avoid skew: one id may have a third of the links.
    flagged_df = tables.tweets.groupBy("tweet_id").agg(
        F.max(has_negative_counter()).alias("invalid")
    )
    joined_df = linked_ids.join(flagged_df, "tweet_id", "full")
    return joined_df.filter(F.coalesce("invalid", F.lit(True))).select("tweet_id")


class _Erasure:
    def __init__(
        self, ids: DataFrame, mirror_dir: str, reports_dir: str, folder: Folder
    ) -> None:
        self.spark, self.folder = ids.sparkSession, folder
        self.mirror = Mirror.latest(self.spark, mirror_dir)
        if not self.mirror.version:
            raise SourceError(
                f"{mirror_dir} is not a mirror, and a source is never changed"
            )
        self.reports = backfill_table(self.spark, reports_dir)
        requested_ids = ids.select(F.col("tweet_id").cast("long")).dropna()
        self.tweet_ids = self._step("tweet_ids", requested_ids.distinct)
        self.link_ids = self._step("link_ids", lambda: self._erased(LINKS).select("id"))

    def carry_out(self) -> dict:
        segment_counts = self._step("places", self._places).collect()
        affected_keys = {(row.table, row.load, row.row_day) for row in segment_counts}
        segments = [
            s for s in self.mirror.pieces if (s.table, s.load, s.day) in affected_keys
        ]
        corrections = self._step("corrections", lambda: self._corrections(segments))
        self._step(CHANGE_LOG, lambda: _build_change_log(corrections))
        self._correct_reports(corrections)
        self._rewrite(segments)
        erased_counts = {
            t: sum(row["count"] for row in segment_counts if row.table == t)
            for t in FACT_TABLES
        }
        return {
            "erased_rows": erased_counts,
            "folders_to_delete": self.mirror.sweep(self.spark),
        }

    def _step(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        return read_or_compute(self.spark, self.folder, name, compute)

    def _keys(self, table: str) -> tuple[DataFrame, str]:
        """Return the key values to erase from a table and the name of its join key."""
        key = FOREIGN_KEYS[table][0] if table in FOREIGN_KEYS else "id"
        return (self.link_ids if table == SENTIMENTS else self.tweet_ids).toDF(key), key

    def _erased(self, table: str) -> DataFrame:
        return prefiltered_semi_join(
            self.mirror.read_with_places(self.spark, table), *self._keys(table)
        )

    def _places(self) -> DataFrame:
        """Count the rows to erase in each mirror segment."""
        counts = (
            self._erased(table)
            .groupBy(F.lit(table).alias("table"), "load", "row_day")
            .count()
            for table in FACT_TABLES
        )
        return reduce(DataFrame.union, counts)

    def _corrections(self, segments: list[Segment]) -> DataFrame:
        """Return affected report rows with ``erased_tweets`` and ``new`` metrics (null to delete)."""
        tweet_segments = [segment for segment in segments if segment.table == TWEETS]
        specs = [
            s
            for s in stored_specs(self.reports)
            if any(seg.lies_in(s.window) for seg in tweet_segments)
        ]
        windows = {spec.window for spec in specs}
        join_keys = [*WINDOW_BOUNDS, "entity_id"]
        tables = open_tables(self.spark, self.mirror).narrowed_to(*windows)
        erased_tweets = store(
            prefiltered_semi_join(tables.tweets, self.tweet_ids, "tweet_id")
        )
        erased_totals = compute_window_totals(
            tables.replace({TWEETS: erased_tweets}), windows
        )
        erased_totals = store(
            erased_totals.select(
                *join_keys, F.col("tweet_count").alias("erased_tweets")
            )
        )
        reports = prefilter_by_keys(
            self.reports.read(map(partition_of, specs)), erased_totals, "entity_id"
        )
        affected_df = store(reports.join(erased_totals, join_keys))

        remaining_df = skew_aware_join(
            tables.tweets, self.tweet_ids, "tweet_id", "left_anti"
        )
        filtered_tables = tables.replace({TWEETS: remaining_df}).about(
            affected_df.select("entity_id").distinct()
        )
        scored_df = score_totals(compute_window_totals(filtered_tables, windows))
        return affected_df.join(
            scored_df.select(*join_keys, F.struct(*_METRIC_COLUMNS).alias("new")),
            join_keys,
            "left",
        )

    def _correct_reports(self, corrections: DataFrame) -> None:
        if partitions := self.reports.partitions_of(corrections):
            unchanged_df = self.reports.read(partitions).join(
                corrections, _KEYS, "left_anti"
            )
            new_metrics = {name: F.col("new")[name] for name in _METRIC_COLUMNS}
            restated_df = corrections.filter(F.col("new").isNotNull()).withColumns(
                new_metrics
            )
            self.reports.replace(
                unchanged_df.union(restated_df.select(*unchanged_df.columns)),
                partitions,
            )

    def _rewrite(self, segments: list[Segment]) -> None:
        mirror_subset = replace(self.mirror, pieces=segments)
        updates = new_tombstones(
            self.mirror, {TWEETS: self.tweet_ids, LINKS: self.link_ids}
        )
        for table in {segment.table for segment in segments}:
            df = mirror_subset.read(self.spark, table)
            ids, key = self._keys(table)
            remaining_df = skew_aware_join(
                df, broadcast_if_small(ids), key, "left_anti"
            )
            updates[table] = remaining_df.select(*df.columns)
        if updates:
            self.mirror.publish(
                self.spark, updates, segments, self.mirror.mark, rebalance=False
            )


def _build_change_log(corrections: DataFrame) -> DataFrame:
    new_metrics = F.col("new")
    metric_columns = (
        column
        for name in _CHANGE_LOG_METRICS
        for column in (
            F.col(name).alias(f"old_{name}"),
            new_metrics[name].alias(f"new_{name}"),
        )
    )
    outcome = (
        F.when(new_metrics.isNull(), "removed").otherwise("restated").alias("outcome")
    )
    return corrections.select(*_KEYS, outcome, "erased_tweets", *metric_columns)

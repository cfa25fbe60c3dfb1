"""Alerts for links that are not scored in time, which the reports would silently drop.

A watermark would discard late-arriving links, which are the most likely to be unscored. Instead,
sentiment timestamps are logged in a date-partitioned table, and each batch checks its links,
however late, against the surrounding partitions.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.functions.calendar import to_micros, shift_timestamp, utc_date, week_of
from terracetalk.operators.joins import build_key_range_filter
from terracetalk.schemas import LINKS, SENTIMENTS
from terracetalk.sources.tables import Source, Tables
from terracetalk.storage.scratch import materialize
from terracetalk.storage.versioned import VersionedTable
from terracetalk.streaming.job import StreamJob
from terracetalk.streaming.redelivery import days_within, deduplicate_batch
from terracetalk.streaming.replay import replay
from terracetalk.windows import HOUR

_LINK_SCHEMA = "link_id long, tweet_id long, entity_id long, linked_at timestamp"


class UnscoredLinks(StreamJob):
    """Appends to ``alerts`` each link with no sentiment within ``patience`` before or after it.

    A link is overdue once the sentiment stream is ``max_delay`` past its deadline. A sentiment
    scored after the deadline has no effect. One that was scored in time but arrives after the alert
    retracts it, so the final result is independent of arrival order.
    """

    streamed = (LINKS, SENTIMENTS)
    patience = HOUR

    @cached_property
    def alerts(self) -> VersionedTable:
        schema = f"{_LINK_SCHEMA}, deadline_utc timestamp"
        return self.table("alerts", schema, week_of("linked_at"))

    @cached_property
    def withdrawn(self) -> VersionedTable:
        """IDs of links whose alerts were retracted as false positives."""
        return self.table("withdrawn", "link_id long")

    @cached_property
    def waiting(self) -> VersionedTable:
        """Pending links that are neither scored nor overdue yet."""
        return self.table("waiting", _LINK_SCHEMA)

    @cached_property
    def scorings(self) -> VersionedTable:
        return self.table(
            "scorings", "link_id long, scored_at timestamp", utc_date("scored_at")
        )

    def transform(self, streams: Tables) -> DataFrame:
        scores_df = streams.sentiments.select("link_id", "scored_at")
        return streams.links.unionByName(scores_df, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_links_df = batch_df.filter(F.col("linked_at").isNotNull()).drop("scored_at")
        new_scores_df = batch_df.select("link_id", "scored_at").dropna(
            subset="scored_at"
        )
        self.scorings.append(new_scores_df, mark=batch_id)
        if self.alerts.partitions:
            alerted_df = self.alerts.read().filter(
                build_key_range_filter(new_scores_df, "link_id")
            )
            self.withdrawn.append(
                self._served(alerted_df, new_scores_df), mark=batch_id
            )

        unscored_df = materialize(
            self._unserved(self.waiting.read().unionByName(new_links_df))
        )
        is_overdue = self._is_overdue()
        alerts_df = deduplicate_batch(
            self._as_alerts(unscored_df.filter(is_overdue)), self.alerts, "linked_at"
        )
        # Commit the pending links last so that a retried batch finds the same links overdue.
        self.alerts.append(alerts_df, mark=batch_id)
        self.waiting.replace(
            unscored_df.filter(~is_overdue), self.waiting.partitions, mark=batch_id
        )

    def result(self) -> DataFrame:
        return self.alerts.read().join(self.withdrawn.read(), "link_id", "left_anti")

    def final_result(self) -> DataFrame:
        return self.result().unionByName(self._as_alerts(self.waiting.read()))

    def _unserved(self, links_df: DataFrame) -> DataFrame:
        scores_df = self.scorings.read(
            days_within(links_df, F.col("linked_at"), self.patience)
        )
        scored_ids_df = self._served(
            links_df, scores_df.filter(build_key_range_filter(links_df, "link_id"))
        )
        return links_df.join(scored_ids_df, "link_id", "left_anti").distinct()

    def _served(self, links_df: DataFrame, scores_df: DataFrame) -> DataFrame:
        """Return the IDs of links scored within ``patience`` of their ``linked_at``."""
        delay = F.abs(F.unix_micros("scored_at") - F.unix_micros("linked_at"))
        on_time_df = scores_df.join(links_df, "link_id").filter(
            delay <= to_micros(self.patience)
        )
        return on_time_df.select("link_id").distinct()

    def _is_overdue(self) -> Column:
        latest_partition_df = self.scorings.read(self.scorings.partitions[-1:])
        (latest_micros,) = latest_partition_df.agg(
            F.max(F.unix_micros("scored_at"))
        ).first()
        elapsed_micros = F.lit(latest_micros) - F.unix_micros("linked_at")
        return F.coalesce(
            elapsed_micros > to_micros(self.patience + self.max_delay), F.lit(False)
        )

    def _as_alerts(self, links_df: DataFrame) -> DataFrame:
        return links_df.withColumn(
            "deadline_utc", shift_timestamp("linked_at", self.patience)
        )


def stream_unscored_links(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Return links with no sentiment within an hour, including those still pending at the end."""
    return replay(UnscoredLinks, spark, source, output_dir)

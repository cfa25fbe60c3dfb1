"""Sessionization of each entity's links with a 30-minute inactivity gap.

A popular club is never inactive, so a single session can hold a large share of the stream. Spark's
``session_window`` would send all of it to one task and keep its tweet IDs in one state row.
Instead, links are pre-aggregated into 30-minute buckets, the buckets are merged into sessions, and
distinct tweets are counted by joining with the stored links. Links may arrive out of order.
"""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terracetalk.functions.calendar import (
    period_number,
    shift_timestamp,
    utc_date,
    week_of,
)
from terracetalk.operators.joins import skew_aware_join
from terracetalk.operators.mentions import get_entity_links, sums
from terracetalk.schemas import LINKS
from terracetalk.sources.tables import Source, Tables
from terracetalk.storage.scratch import materialize
from terracetalk.storage.versioned import VersionedTable
from terracetalk.streaming.job import StreamJob
from terracetalk.streaming.replay import replay

_SESSION_KEYS = ["entity_id", "session_start"]


class BuzzSessions(StreamJob):
    """Maintains all sessions, regardless of size, in ``sessions`` and their tweets in ``links``."""

    streamed = (LINKS,)
    gap = timedelta(minutes=30)
    min_links = 5

    @cached_property
    def sessions(self) -> VersionedTable:
        schema = """
            entity_id long, session_start timestamp, session_end timestamp, links long,
            tweet_count long
        """
        return self.table("sessions", schema, utc_date("session_end"))

    @cached_property
    def links(self) -> VersionedTable:
        schema = "entity_id long, tweet_id long, linked_at timestamp"
        return self.table("links", schema, week_of("linked_at"))

    def transform(self, streams: Tables) -> DataFrame:
        return get_entity_links(streams).select(*self.links.schema.names)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        (start_date,) = batch_df.agg(
            utc_date(shift_timestamp(F.min("linked_at"), -self.gap))
        ).first()
        partitions = self.sessions.partitions_from(start_date)
        merged_df = materialize(self._merge(self.sessions.read(partitions), batch_df))
        tweet_links_df = batch_df.filter(F.col("tweet_id").isNotNull())
        # Commit the links last so that a retried batch identifies the same tweets as new.
        self.sessions.replace(
            self._count_tweets(merged_df, tweet_links_df), partitions, mark=batch_id
        )
        self.links.append(tweet_links_df, mark=batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read().filter(F.col("links") >= self.min_links)

    def _merge(self, existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Merge new links with existing sessions. ``tweet_count`` does not yet include the batch."""
        buckets_df = batch_df.groupBy(
            "entity_id", period_number("linked_at", self.gap).alias("slot")
        ).agg(
            F.min("linked_at").alias("session_start"),
            F.max("linked_at").alias("session_end"),
            F.count("*").alias("links"),
        )
        entity_window = Window.partitionBy("entity_id").orderBy("session_start")
        preceding_window = entity_window.rowsBetween(Window.unboundedPreceding, -1)
        is_new_session = F.col("session_start") > shift_timestamp(
            F.max("session_end").over(preceding_window), self.gap
        )
        return (
            existing_df.unionByName(buckets_df, allowMissingColumns=True)
            .withColumn("opens", is_new_session)
            .withColumn("session", F.count_if("opens").over(entity_window))
            .groupBy("entity_id", "session")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                *sums(["links", "tweet_count"]),
                F.count("tweet_count").alias("stored_parts"),
                (F.count("slot") > 0).alias("grown"),
            )
        )

    def _count_tweets(self, sessions_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Increment distinct tweet counts, recounting in full where existing sessions merged."""
        needs_recount = F.col("stored_parts") > 1
        updated_df = sessions_df.filter("grown")
        links_df = batch_df.withColumn("is_new", F.lit(True))
        start_week, any_needs_recount = (
            updated_df.filter(F.col("stored_parts") > 0)
            .agg(week_of(F.min("session_start")), F.bool_or(needs_recount))
            .first()
        )
        if start_week is not None:
            history_df = self.links.read(self.links.partitions_from(start_week))
            history_df = history_df.withColumn("is_new", F.lit(False))
            tweet_ids_df = batch_df.select("tweet_id").distinct()
            matched_links_df = skew_aware_join(
                history_df, tweet_ids_df, "tweet_id", "left_semi"
            )
            links_df = links_df.unionByName(matched_links_df)
            if any_needs_recount:
                recount_links_df = history_df.join(
                    updated_df.filter(needs_recount), "entity_id", "left_semi"
                )
                links_df = links_df.unionByName(recount_links_df)

        # Links in a bucket are less than one gap apart, so a bucket belongs to at most one session.
        bucket_bounds = (
            period_number(bound, self.gap) for bound in ("session_start", "session_end")
        )
        buckets_df = updated_df.select(
            *_SESSION_KEYS, F.explode(F.sequence(*bucket_bounds)).alias("slot")
        )
        counts_df = (
            links_df.withColumn("slot", period_number("linked_at", self.gap))
            .join(buckets_df, ["entity_id", "slot"])
            .groupBy(*_SESSION_KEYS, "tweet_id")
            .agg(F.every("is_new").alias("is_new"))
            .groupBy(*_SESSION_KEYS)
            .agg(F.count("*").alias("seen"), F.count_if("is_new").alias("new"))
        )
        incremented_count = F.zeroifnull("tweet_count") + F.zeroifnull("new")
        tweet_count = F.when(needs_recount, F.zeroifnull("seen")).otherwise(
            incremented_count
        )
        return sessions_df.join(counts_df, _SESSION_KEYS, "left").withColumn(
            "tweet_count", tweet_count
        )


def stream_buzz_sessions(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Return each entity's sessions with at least five links, including open sessions."""
    return replay(BuzzSessions, spark, source, output_dir)

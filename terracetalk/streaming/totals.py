"""Streaming totals and scores from the sentiment stream joined to static links and tweets.

Periods are based on tweet time, and a sentiment can arrive weeks after its tweet, so no period is
ever finalized. Each micro-batch is aggregated into increments and merged into affected partitions.
"""

from abc import abstractmethod
from collections.abc import Callable
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from terracetalk.functions.calendar import (
    floor_time,
    to_micros,
    period_number,
    shift_timestamp,
    utc_date,
    week_of,
)
from terracetalk.functions.labels import count_by_sentiment
from terracetalk.operators.entities import filter_by_leagues
from terracetalk.operators.joins import range_pruned_semi_join
from terracetalk.operators.mentions import (
    CONFIDENCE_SUM,
    collapse_fetches,
    get_dated_tweets,
    get_entity_links,
    join_mentions,
    compute_mention_increments,
    sums,
)
from terracetalk.operators.scoring import score_hype
from terracetalk.operators.window_totals import (
    HALF_COUNTS,
    SLICE_KEYS,
    WINDOW_MEASURES,
    WindowSet,
    distinct_counts,
    half_counts,
    slice_tweets,
)
from terracetalk.plans.reports import (
    assemble_reports,
    build_daily_specs,
    build_league_roster,
)
from terracetalk.schemas import (
    MENTION_COUNTS,
    NAMED_REPORT_SCHEMA,
    SENTIMENTS,
    TWEETS,
    WINDOW_BOUNDS,
)
from terracetalk.sources.tables import Source, Tables
from terracetalk.storage.report_files import format_run_id
from terracetalk.storage.scratch import materialize
from terracetalk.storage.versioned import VersionedTable, aggregate_on
from terracetalk.streaming.job import StreamJob
from terracetalk.streaming.redelivery import deduplicate_batch
from terracetalk.streaming.replay import replay
from terracetalk.windows import CUTOFF_HOUR, DAY, HOUR, daily_cutoff


def _lookup_mentions(
    sentiments: DataFrame,
    static_tables: Tables,
    aggregate_tweets: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return a batch's mention rows, reading only the links and tweets it references."""
    links = range_pruned_semi_join(
        get_entity_links(static_tables), sentiments, "link_id"
    )
    links = materialize(links.drop("linked_at"))
    tweets = range_pruned_semi_join(get_dated_tweets(static_tables), links, "tweet_id")
    return join_mentions(links, sentiments, aggregate_tweets(tweets))


class MentionCounter(StreamJob):
    """Base job that deduplicates redelivered sentiments so each is counted exactly once."""

    streamed = (SENTIMENTS,)

    @abstractmethod
    def count(self, sentiments: DataFrame, batch_id: int) -> None:
        """Add sentiments that have not been counted before to the totals."""

    @cached_property
    def counted(self) -> VersionedTable:
        return self.table(
            "counted", "sentiment_id long, scored_at timestamp", week_of("scored_at")
        )

    def transform(self, streams: Tables) -> DataFrame:
        return streams.sentiments.drop("confidence")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Commit the IDs last so that a retried batch identifies the same sentiments as new.
        new_sentiments = materialize(
            deduplicate_batch(batch, self.counted, "scored_at")
        )
        self.count(new_sentiments, batch_id)
        self.counted.append(new_sentiments, mark=batch_id)


class HourlyMentions(MentionCounter):
    """Maintains hourly mention counts and peak engagement per entity in ``hours``."""

    keys = ("entity_id", "hour_start_utc")

    @cached_property
    def hours(self) -> VersionedTable:
        schema = """
            entity_id long, hour_start_utc timestamp, total_mentions long, positive_mentions long,
            negative_mentions long, neutral_mentions long, peak_engagement long
        """
        return self.table("hours", schema, utc_date("hour_start_utc"))

    def count(self, sentiments: DataFrame, batch_id: int) -> None:
        peak = F.max("peak_engagement").alias("peak_engagement")
        aggregate_by_hour = partial(
            collapse_fetches, hour_start_utc=floor_time("tweet_date", HOUR)
        )
        mentions = _lookup_mentions(sentiments, self.at_rest, aggregate_by_hour)
        increments = mentions.groupBy(*self.keys).agg(*count_by_sentiment(), peak)
        self.hours.merge(
            increments,
            aggregate_on(self.keys, *sums(MENTION_COUNTS), peak),
            mark=batch_id,
        )

    def result(self) -> DataFrame:
        return self.hours.read()


class TrailingHype(MentionCounter):
    """Maintains hype scores per entity in ``windows``, over 24-hour windows sliding by 6 hours."""

    keys = ("window_end_utc", "entity_id")
    step = 6 * HOUR

    @cached_property
    def windows(self) -> VersionedTable:
        count_fields = ", ".join(
            f"{name} long" for name in ("total_mentions", *HALF_COUNTS)
        )
        schema = f"window_end_utc timestamp, entity_id long, {count_fields}, hype_score double"
        return self.table("windows", schema, utc_date("window_end_utc"))

    def count(self, sentiments: DataFrame, batch_id: int) -> None:
        num_slices = DAY // self.step
        first_slice = F.col("first_slice")
        midpoint = first_slice + num_slices // 2
        end = shift_timestamp(
            F.timestamp_micros((first_slice + num_slices) * to_micros(self.step)),
            CUTOFF_HOUR * HOUR,
        )
        slice_index = period_number(
            shift_timestamp("tweet_date", -CUTOFF_HOUR * HOUR), self.step
        )
        increments = (
            _lookup_mentions(
                sentiments,
                self.at_rest,
                partial(slice_tweets, slice_of_row=slice_index),
            )
            .groupBy(*SLICE_KEYS)
            .agg(*count_by_sentiment())
            .withColumn(
                "first_slice",
                F.explode(F.sequence(F.col("slice") - num_slices + 1, "slice")),
            )
            .groupBy(end.alias("window_end_utc"), "entity_id")
            .agg(
                *distinct_counts(["total_mentions"], first_slice),
                *half_counts(first_slice, midpoint),
            )
        )
        sum_counts = aggregate_on(self.keys, *sums(["total_mentions", *HALF_COUNTS]))
        self.windows.merge(
            increments,
            lambda stored, new: score_hype(sum_counts(stored, new)),
            mark=batch_id,
        )

    def result(self) -> DataFrame:
        output_columns = [*self.keys, "total_mentions", "recent_mentions", "hype_score"]
        return self.windows.read().select(*output_columns)


class LiveReports(StreamJob):
    """Incrementally updates the four daily reports for the ``as_of`` run in ``reports``.

    Report rows also store the totals used to compute their scores, so batches can be merged in.
    Processed mention rows are stored in ``mentions`` to identify new mentions and tweets. Each
    cutoff has its own subdirectory in ``output_dir``.
    """

    streamed = (SENTIMENTS,)
    keys = (*WINDOW_BOUNDS, "entity_id")
    buckets = 8

    def __init__(
        self,
        static_tables: Tables,
        output_dir: str,
        as_of: datetime,
        cutoff_hour: int = CUTOFF_HOUR,
    ) -> None:
        super().__init__(
            static_tables,
            f"{output_dir}/{format_run_id(daily_cutoff(as_of, cutoff_hour))}",
        )
        self._specs = build_daily_specs(as_of, cutoff_hour)
        self._windows = WindowSet(spec.window for spec in self._specs)

    @cached_property
    def reports(self) -> VersionedTable:
        schema = StructType(list(NAMED_REPORT_SCHEMA))
        for name in (*CONFIDENCE_SUM, "mention_rows", "confidence_rows", *HALF_COUNTS):
            schema.add(name, CONFIDENCE_SUM.get(name, "long"))
        return self.table(
            "reports", schema, F.pmod(F.xxhash64("entity_id"), self.buckets)
        )

    @cached_property
    def mentions(self) -> VersionedTable:
        schema = """
            sentiment_id long, link_id long, tweet_id long, entity_id long, slice int,
            previous_slice int, sentiment string, confidence double, tweet_date timestamp,
            mention_rows long, total_retweets long, total_likes long, total_replies long,
            peak_engagement long
        """
        return self.table("mentions", schema, F.col("slice"))

    @cached_property
    def _roster(self) -> DataFrame:
        return materialize(build_league_roster(self.at_rest))

    @cached_property
    def _relevant(self) -> Tables:
        (span,) = self._windows.spans()
        tweets_in_span = self.at_rest.tweets.filter(span.covers("tweet_date"))
        return self.at_rest.replace({TWEETS: tweets_in_span}).about(
            filter_by_leagues(self.at_rest.entities)
        )

    def transform(self, streams: Tables) -> DataFrame:
        return streams.sentiments.drop("scored_at")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        batch_mentions = _lookup_mentions(
            batch, self._relevant, self._windows.slice_tweets
        )
        new_df = materialize(batch_mentions.select(*self.mentions.schema.names))
        stored_df = range_pruned_semi_join(self.mentions.read(), new_df, "tweet_id")
        combined_df = new_df.withColumn("is_new", F.lit(True)).unionByName(
            stored_df, allowMissingColumns=True
        )
        increments = self._windows.add_up(
            compute_mention_increments(combined_df, F.col("is_new"), *SLICE_KEYS)
        )
        # Commit the mention rows last so that a retried batch identifies the same rows as new.
        self.reports.merge(increments, self._rescore, mark=batch_id)
        self.mentions.append(new_df, mark=batch_id)

    def result(self) -> DataFrame:
        return self.reports.read().select(*NAMED_REPORT_SCHEMA.names)

    def _rescore(self, stored: DataFrame, increments: DataFrame) -> DataFrame:
        stored_totals = stored.select(*self.keys, *WINDOW_MEASURES).dropDuplicates(
            [*self.keys]
        )
        totals = aggregate_on(self.keys, *sums(WINDOW_MEASURES))(
            stored_totals, increments
        )
        return assemble_reports(totals, self._roster, self._specs)


def stream_hourly_mentions(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Return mention counts, sentiment counts and peak engagement per entity and tweet hour."""
    return replay(HourlyMentions, spark, source, output_dir)


def stream_trailing_24h_hype(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Return each entity's 24-hour hype score at the daily cutoff and every six hours after it."""
    return replay(TrailingHype, spark, source, output_dir)


def stream_daily_reports(
    spark: SparkSession, source: Source, as_of: datetime, output_dir: str | None = None
) -> DataFrame:
    """Build the four daily reports from the sentiment stream. The output matches the batch job."""
    return replay(LiveReports, spark, source, output_dir, as_of=as_of)

"""Streaming ingestion of tweets and lineup files, with a quarantine for invalid records."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.functions.calendar import next_cutoff, utc_date
from terracetalk.functions.labels import has_negative_counter
from terracetalk.schemas import LINEUP_FILES, TWEETS
from terracetalk.sources.lineup_files import OK, explode_listings, parse_lineup_files
from terracetalk.sources.tables import Source, Tables
from terracetalk.storage.versioned import VersionedTable, aggregate_on
from terracetalk.streaming.job import StreamJob
from terracetalk.streaming.redelivery import deduplicate_batch
from terracetalk.streaming.replay import replay


class TweetIntake(StreamJob):
    """Deduplicates tweet rows, routing valid ones to ``tweets`` and the rest to ``quarantine``."""

    streamed = (TWEETS,)
    columns = """
        tweet_id long, tweet_date timestamp, retweet_count long, like_count long, reply_count long,
        fetched_at timestamp, window_end_utc timestamp, status string
    """

    @cached_property
    def tweets(self) -> VersionedTable:
        return self.table("tweets", self.columns, utc_date("fetched_at"))

    @cached_property
    def quarantine(self) -> VersionedTable:
        return self.table("quarantine", self.columns, F.col("status"))

    def transform(self, streams: Tables) -> DataFrame:
        status = (
            F.when(F.col("tweet_date").isNull(), "undated")
            .when(has_negative_counter(), "negative_count")
            .when(F.col("fetched_at") >= F.col("window_end_utc"), "late")
            .otherwise("on_time")
        )
        with_cutoff_df = streams.tweets.withColumn(
            "window_end_utc", next_cutoff("tweet_date")
        )
        return with_cutoff_df.withColumn("status", status)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.col("status").isin("late", "on_time")
        for table, condition in ((self.tweets, is_valid), (self.quarantine, ~is_valid)):
            table.append(
                deduplicate_batch(batch_df.filter(condition), table, "fetched_at"),
                mark=batch_id,
            )

    def result(self) -> DataFrame:
        return self.tweets.read().unionByName(self.quarantine.read())


class LineupUpdates(StreamJob):
    """Upserts each listed player's team into ``players``. Invalid files go to ``rejected``."""

    streamed = (LINEUP_FILES,)

    @cached_property
    def players(self) -> VersionedTable:
        schema = """
            league string, player_key string, team_name string, file_id long, row_no long,
            file_count long
        """
        return self.table("players", schema, F.col("league"))

    @cached_property
    def rejected(self) -> VersionedTable:
        schema = """
            file_id long, league string, content string, received_at timestamp, status string
        """
        return self.table("rejected", schema, F.col("status"))

    def transform(self, streams: Tables) -> DataFrame:
        files_df = parse_lineup_files(streams.lineup_files)
        return files_df.withColumn(
            "content", F.when(F.col("status") != OK, F.col("content"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = ["league", "player_key"]
        listing_cols = ("file_id", "row_no", "team_name")
        latest_aggs = [
            F.max(F.struct(*listing_cols))[name].alias(name) for name in listing_cols
        ]
        per_file_df = (
            explode_listings(batch_df).groupBy(*keys, "file_id").agg(*latest_aggs[1:])
        )
        self.players.merge(
            per_file_df.withColumn("file_count", F.lit(1)),
            aggregate_on(keys, *latest_aggs, F.sum("file_count").alias("file_count")),
            mark=batch_id,
        )
        self.rejected.append(batch_df.filter(F.col("status") != OK), mark=batch_id)

    def result(self) -> DataFrame:
        return self.players.read()


def stream_tweet_intake(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Return distinct tweet rows tagged ``on_time``, ``late``, ``undated`` or ``negative_count``."""
    return replay(TweetIntake, spark, source, output_dir)


def stream_lineup_updates(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Return each player's team from the latest file listing them, regardless of arrival order."""
    return replay(LineupUpdates, spark, source, output_dir)

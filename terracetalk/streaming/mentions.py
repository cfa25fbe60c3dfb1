"""Incremental join of the tweet, link and sentiment streams into mentions.

Spark's stream-stream join sends all rows for a key to one state store, which adaptive execution
cannot split, so one hot tweet or link key stalls the whole stream. Instead, rows that may still
match are buffered in a date-partitioned table and joined to each micro-batch with batch joins. The
result is independent of arrival order.
"""

from datetime import date
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.functions.calendar import to_micros, shift_timestamp, utc_date
from terracetalk.operators.joins import range_pruned_semi_join
from terracetalk.operators.reduction import is_broadcastable, prefilter_by_keys
from terracetalk.schemas import ARRIVAL_TIME_COLUMNS, FACT_TABLES
from terracetalk.sources.tables import Source, Tables, join_columns
from terracetalk.storage.scratch import materialize, working_tables
from terracetalk.storage.versioned import VersionedTable
from terracetalk.streaming.job import StreamJob
from terracetalk.streaming.redelivery import days_within
from terracetalk.streaming.replay import replay
from terracetalk.windows import DAY

_FACT_ARRIVAL_TIME_COLUMNS = [ARRIVAL_TIME_COLUMNS[table] for table in FACT_TABLES]

# Union schema of the three streams. A row populates only its own stream's columns and timestamp.
_ARRIVAL_SCHEMA = """
    tweet_id long, tweet_date timestamp, retweet_count long, like_count long, reply_count long,
    fetched_at timestamp,
    link_id long, entity_id long, linked_at timestamp,
    sentiment_id long, sentiment string, confidence double, scored_at timestamp
"""


class MentionJoin(StreamJob):
    """Joins links to tweet rows and sentiments within ``patience``, appending to ``mentions``."""

    streamed = FACT_TABLES
    patience = DAY

    @cached_property
    def mentions(self) -> VersionedTable:
        schema = """
            sentiment_id long, link_id long, tweet_id long, entity_id long, tweet_date timestamp,
            fetched_at timestamp, sentiment string, confidence double, retweet_count long,
            like_count long, reply_count long
        """
        return self.table("mentions", schema, utc_date("fetched_at"))

    @cached_property
    def held(self) -> VersionedTable:
        """Join state: rows that can still match a row arriving at most ``max_delay`` late."""
        return self.table("held", _ARRIVAL_SCHEMA, _arrival_day())

    @cached_property
    def released(self) -> VersionedTable:
        """Rows evicted from the join state. A partition is read only for data past ``max_delay``."""
        return self.table("released", _ARRIVAL_SCHEMA, _arrival_day())

    def transform(self, streams: Tables) -> DataFrame:
        union = partial(DataFrame.unionByName, allowMissingColumns=True)
        return reduce(union, (streams.tweets, streams.links, streams.sentiments))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # A batch spans few days, so a large one writes well-sized files without a shuffle by date.
        append = partial(
            VersionedTable.append, mark=batch_id, rebalance=is_broadcastable(batch_df)
        )
        with working_tables(self.spark):
            append(
                self.mentions,
                self._new_mentions(batch_df, self._earlier_rows(batch_df)),
            )

        cutoff_date = self._first_day_in_reach(self.held.read().unionByName(batch_df))
        expired_partitions = set(self.held.partitions) - set(
            self.held.partitions_from(cutoff_date)
        )
        is_retained = (
            _arrival_day() >= F.lit(cutoff_date)
            if cutoff_date > date.min
            else F.lit(True)
        )
        append(
            self.released,
            self.held.read(expired_partitions).unionByName(
                batch_df.filter(~is_retained)
            ),
        )
        append(self.held, batch_df.filter(is_retained), replacing=expired_partitions)

    def result(self) -> DataFrame:
        return self.mentions.read()

    def _earlier_rows(self, batch_df: DataFrame) -> DataFrame:
        """Read buffered and evicted rows from the date partitions that the batch could join to."""
        days = days_within(
            batch_df, F.coalesce(*_FACT_ARRIVAL_TIME_COLUMNS), 2 * self.patience
        )
        return self.held.read(days).unionByName(self.released.read(days))

    def _new_mentions(self, batch_df: DataFrame, history_df: DataFrame) -> DataFrame:
        """Join only the links that are new or match a new tweet row or sentiment."""
        new_tweets_df, new_links_df, new_labels_df = _split_by_stream(
            batch_df, is_new=True
        )
        old_tweets_df, old_links_df, old_labels_df = _split_by_stream(
            history_df, is_new=False
        )
        affected_links_df = range_pruned_semi_join(
            old_links_df, new_tweets_df, "tweet_id"
        ).unionByName(range_pruned_semi_join(old_links_df, new_labels_df, "link_id"))
        links_df = new_links_df.unionByName(materialize(affected_links_df.distinct()))
        tweets_df = new_tweets_df.unionByName(
            prefilter_by_keys(old_tweets_df, links_df, "tweet_id")
        )
        labels_df = new_labels_df.unionByName(
            prefilter_by_keys(old_labels_df, links_df, "link_id")
        )
        # Tweet rows are the widest, so join them last to shuffle them only once.
        return (
            links_df.join(labels_df, "link_id")
            .join(tweets_df, "tweet_id")
            .filter(self._near_link("fetched_at") & self._near_link("scored_at"))
            .filter(F.greatest(*(f"new_in_{table}" for table in FACT_TABLES)))
        )

    def _near_link(self, ts_col: str) -> Column:
        return F.abs(F.unix_micros(ts_col) - F.unix_micros("linked_at")) <= to_micros(
            self.patience
        )

    def _first_day_in_reach(self, df: DataFrame) -> date:
        """Return the earliest date that can still match upcoming rows from the slowest stream."""
        # Double the join window: a tweet row and a sentiment can fall on either side of their link.
        retention = 2 * self.patience + self.max_delay
        days = df.agg(
            *(
                utc_date(shift_timestamp(F.max(ts_col), -retention))
                for ts_col in _FACT_ARRIVAL_TIME_COLUMNS
            )
        ).first()
        return min(day or date.min for day in days)


def _arrival_day() -> Column:
    return utc_date(F.coalesce(*_FACT_ARRIVAL_TIME_COLUMNS))


def _split_by_stream(df: DataFrame, is_new: bool) -> list[DataFrame]:
    """Split unioned rows into tweets, links and sentiments, each flagged with ``is_new``."""
    return [
        df.filter(F.col(ARRIVAL_TIME_COLUMNS[table]).isNotNull()).select(
            *join_columns(table), F.lit(is_new).alias(f"new_in_{table}")
        )
        for table in FACT_TABLES
    ]


def stream_mention_join(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Return the mentions whose tweet row and sentiment arrived within a day of their link."""
    return replay(MentionJoin, spark, source, output_dir)

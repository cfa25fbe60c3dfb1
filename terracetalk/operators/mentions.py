"""Joins and aggregations that derive mentions from tweets, links and sentiments.

A *mention* is one sentiment on a link between a tweet and an entity. A *mention row* is a row of
the naive three-table join, where every repeated tweet fetch and every redelivered sentiment
duplicates the mention. Reports count distinct mentions and tweets, but sum engagement and
confidence over mention rows.

This module avoids that fan-out. A tweet's fetches are pre-aggregated into one weighted row before
the join, and distinct counts are computed in stages (mention, tweet, group). Stages that keep
nearly as many rows as the join reuse its partition count, stored as a hint on the weight column.
Only a few partial sums are grouped by a skewed key such as the entity. Spark prunes the measures
that a query does not select.
"""

from collections.abc import Callable, Iterable
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terracetalk.functions.exact_sums import (
    combine_sum_parts,
    part_types,
    split_for_sum,
)
from terracetalk.functions.labels import COUNTERS, count_by_sentiment, engagement
from terracetalk.operators.dealing import (
    repartition_by_keys,
    set_partition_hint,
    get_partition_hint,
    estimate_partitions_by_key,
)
from terracetalk.operators.joins import skew_aware_join
from terracetalk.schemas import ENGAGEMENT_SUMS, LINKS, MENTION_COUNTS
from terracetalk.sources.tables import Tables
from terracetalk.windows import TimeWindow

CONFIDENCE_SUM = part_types("confidence_sum")
ROW_SUMS = ("mention_rows", *ENGAGEMENT_SUMS, *CONFIDENCE_SUM, "confidence_rows")
DISTINCT_COUNTS = (*MENTION_COUNTS, "tweet_count")
MEASURES = (*DISTINCT_COUNTS, *ROW_SUMS)

FetchAggregator = Callable[[DataFrame], DataFrame]


def sums(columns: Iterable[str]) -> list[Column]:
    """Return a sum expression for each of ``columns``, aliased to the column name."""
    return [_sum(column) for column in columns]


@cache
def _sum(column: str) -> Column:
    return F.sum(column).alias(column)


def avg_confidence() -> Column:
    """Return the order-independent mean of mention rows' non-null confidences, or null if none."""
    return F.try_divide(combine_sum_parts("confidence_sum"), "confidence_rows")


@cache
def _confidence_terms() -> dict[str, Column]:
    confidence = F.col("confidence")
    weight = F.col("mention_rows")
    confidence_rows = F.when(confidence.isNotNull(), weight)
    return split_for_sum("confidence_sum", confidence, weight) | {
        "confidence_rows": confidence_rows
    }


def fetch_aggregates(condition: Column) -> dict[str, Column]:
    """Return aggregate expressions, keyed by name, over a tweet's rows that match ``condition``."""
    counters = zip(COUNTERS, ENGAGEMENT_SUMS, strict=True)
    return {
        "mention_rows": F.count_if(condition),
        **{
            sum_col: F.sum(F.when(condition, F.zeroifnull(counter)))
            for counter, sum_col in counters
        },
        "peak_engagement": F.max(F.when(condition, engagement())),
        "tweet_date": F.min(F.when(condition, F.col("tweet_date"))),
    }


def collapse_fetches(tweets: DataFrame, **periods: Column) -> DataFrame:
    """Aggregate fetches to one row per tweet, or per tweet and period if their dates differ."""
    aggregates = (
        expr.alias(name) for name, expr in fetch_aggregates(F.lit(True)).items()
    )
    return tweets.withColumns(periods).groupBy("tweet_id", *periods).agg(*aggregates)


def join_mentions(
    links: DataFrame, sentiments: DataFrame, tweets: DataFrame
) -> DataFrame:
    """Inner-join links to tweets first, so date filters reduce the rows joined to sentiments."""
    return _with_sentiments(skew_aware_join(links, tweets, "tweet_id"), sentiments)


def _with_sentiments(linked_tweets: DataFrame, sentiments: DataFrame) -> DataFrame:
    """Join to sentiments, sizing partitions for the deduplication that runs in the same tasks."""
    num_partitions = estimate_partitions_by_key(sentiments, "link_id")
    mentions = repartition_by_keys(linked_tweets, num_partitions, "link_id").join(
        repartition_by_keys(sentiments, num_partitions, "link_id"), "link_id"
    )
    return set_partition_hint(mentions, num_partitions, "mention_rows")


def get_entity_links(tables: Tables, num_partitions: int | None = None) -> DataFrame:
    """Return links with a non-null ``entity_id``, even if it is not in the entities table."""
    return tables.links_in(num_partitions).filter(F.col("entity_id").isNotNull())


def get_linked_tweets(
    tables: Tables, fetches: DataFrame, aggregate_fetches: FetchAggregator
) -> DataFrame:
    """Join :func:`get_entity_links` to the tweet rows produced by ``aggregate_fetches``.

    Large tables with no hot key are repartitioned by tweet once, for both the aggregation and join.
    """
    tweet_ids = tables.read(LINKS).select("tweet_id").union(fetches.select("tweet_id"))
    if tables.is_bucketed or not (
        num_partitions := estimate_partitions_by_key(tweet_ids, "tweet_id")
    ):
        return tables.links_of(aggregate_fetches(fetches)).filter(
            F.col("entity_id").isNotNull()
        )
    tweets = aggregate_fetches(repartition_by_keys(fetches, num_partitions, "tweet_id"))
    return repartition_by_keys(
        get_entity_links(tables, num_partitions), num_partitions, "tweet_id"
    ).join(tweets, "tweet_id")


def get_entity_mentions(
    tables: Tables, fetches: DataFrame, aggregate_fetches: FetchAggregator
) -> DataFrame:
    """Join the result of :func:`get_linked_tweets` to sentiments."""
    linked_tweets = get_linked_tweets(tables, fetches, aggregate_fetches)
    if tables.is_bucketed:
        return linked_tweets.join(tables.sentiments, "link_id")
    return _with_sentiments(linked_tweets, tables.sentiments)


def get_dated_tweets(tables: Tables) -> DataFrame:
    """Return tweet rows with a non-null ``tweet_date``."""
    return tables.tweets.filter(F.col("tweet_date").isNotNull())


def get_dated_mentions(
    tables: Tables, window: TimeWindow | None = None, **periods: Column
) -> DataFrame:
    """Return weighted mention rows for dated tweets, optionally restricted to ``window``.

    ``periods`` are expressions on ``tweet_date`` to group by later, such as its day.
    """
    if window is not None:
        tables = tables.during(window)
    return get_entity_mentions(
        tables, get_dated_tweets(tables), partial(collapse_fetches, **periods)
    )


def _mention_keys(*keys: str) -> list[str]:
    # sentiment_id determines link and label. Adding link_id lets Spark reuse the join partitioning.
    return [*keys, "link_id", "sentiment_id", "sentiment"]


def count_mentions(mentions: DataFrame, *keys: str) -> DataFrame:
    """Count distinct mentions per group, in total and by label.

    Groups finer than an entity, such as entity and hour, gain little from map-side aggregation, so
    they are explicitly repartitioned. Entity-level groups do benefit from it, and are too skewed
    to repartition.
    """
    distinct_mentions = mentions.select(*_mention_keys(*keys)).distinct()
    num_partitions = get_partition_hint(mentions) if set(keys) > {"entity_id"} else None
    return (
        repartition_by_keys(distinct_mentions, num_partitions, *keys)
        .groupBy(*keys)
        .agg(*count_by_sentiment())
    )


def aggregate_per_tweet(mentions: DataFrame, *keys: str) -> DataFrame:
    """Compute mention counts, row sums, peak engagement and earliest date per group and tweet."""
    shared_aggregates = [
        *sums(ROW_SUMS),
        F.max("peak_engagement").alias("peak_engagement"),
        F.min("tweet_date").alias("tweet_date"),
    ]
    distinct_mentions = (
        mentions.withColumns(_confidence_terms())
        .groupBy(*_mention_keys(*keys, "tweet_id"))
        .agg(*shared_aggregates)
    )
    return (
        repartition_by_keys(
            distinct_mentions, get_partition_hint(mentions), *keys, "tweet_id"
        )
        .groupBy(*keys, "tweet_id")
        .agg(
            *count_by_sentiment(),
            F.lit(1).cast("long").alias("tweet_count"),
            *shared_aggregates,
        )
    )


def compute_mention_totals(mentions: DataFrame, *keys: str) -> DataFrame:
    """Compute the :data:`DISTINCT_COUNTS` and :data:`ROW_SUMS` for each group."""
    return aggregate_per_tweet(mentions, *keys).groupBy(*keys).agg(*sums(MEASURES))


def cross_entity_aggregates() -> list[Column]:
    """Return aggregates over :func:`aggregate_per_tweet` rows of entities that may share tweets."""
    return [
        F.count_distinct("entity_id").alias("entity_count"),
        F.count_distinct("tweet_id").alias("tweet_count"),
        *sums(MENTION_COUNTS + ENGAGEMENT_SUMS),
    ]


def compute_mention_increments(
    mentions: DataFrame, is_new: Column, *keys: str
) -> DataFrame:
    """Compute the per-group deltas that ``is_new`` rows add to :func:`compute_mention_totals`.

    ``mentions`` must also include the existing rows for the same tweets, to avoid double-counting
    mentions and tweets.
    """
    # Delta = after - before: all rows count with sign +1, and existing rows also with sign -1.
    signs = F.when(is_new, F.lit([1])).otherwise(F.lit([1, -1]))
    signed = aggregate_per_tweet(
        mentions.withColumn("sign", F.explode(signs)), *keys, "sign"
    )
    deltas = (F.sum(F.col(name) * F.col("sign")).alias(name) for name in MEASURES)
    return signed.groupBy(*keys).agg(*deltas).filter(F.col("mention_rows") > 0)


def with_mention_share(
    df: DataFrame, population: DataFrame, group_cols: list[str], output_col: str
) -> DataFrame:
    """Add each row's ``total_mentions`` as a fraction of its group's total in ``population``."""
    totals = population.groupBy(*group_cols).agg(
        F.sum("total_mentions").alias("group_mentions")
    )
    share = F.col("total_mentions") / F.col("group_mentions")
    return skew_aware_join(df, totals, group_cols).select(
        *df.columns, share.alias(output_col)
    )

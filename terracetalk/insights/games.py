"""Mention metrics for watchlist entities before, during and after each game."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.functions.calendar import to_micros
from terracetalk.functions.numbers import floor_divide
from terracetalk.functions.scores import net_sentiment, total_engagement
from terracetalk.operators.joins import skew_aware_join
from terracetalk.operators.mentions import (
    DISTINCT_COUNTS,
    join_mentions,
    compute_mention_totals,
    sums,
)
from terracetalk.operators.window_totals import (
    SLICE_KEYS,
    distinct_counts,
    slice_tweets,
)
from terracetalk.schemas import ENGAGEMENT_SUMS
from terracetalk.sources.tables import Source, Tables, open_tables
from terracetalk.storage.scratch import store
from terracetalk.windows import DAY, HOUR, TimeWindow, from_micros

# Start and end offsets of each phase, in hours from kickoff.
PHASES = {"pre_game": (-24, 0), "live": (0, 2), "post_game": (2, 24)}

_EDGES = sorted({hours for offsets in PHASES.values() for hours in offsets})
_GRAIN = timedelta(minutes=15)
_PHASE_KEYS = ["entity_id", "kickoff_at", "phase"]


def game_phase_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute mentions, posts, engagement and sentiment per watchlist entity, game and phase."""
    tables = open_tables(spark, source)
    watchlists = tables.watchlists.dropna().distinct()
    # Force a sort-merge join: watchlists compress so well that Spark would broadcast millions of rows.
    watched_entities = watchlists.hint("merge").join(tables.entities, "entity_id")
    entity_phases = watched_entities.withColumn("phase", F.explode(F.lit(list(PHASES))))
    totals = _aggregate_by_phase(
        tables, watchlists.select("entity_id", "kickoff_at").distinct()
    )
    return skew_aware_join(entity_phases, totals, _PHASE_KEYS, "left").select(
        "game_id",
        *_PHASE_KEYS,
        "entity_name",
        F.zeroifnull("total_mentions").alias("mentions_count"),
        F.zeroifnull("tweet_count").alias("posts_count"),
        F.zeroifnull(total_engagement()).alias("engagement_total"),
        net_sentiment().alias("avg_sentiment"),
    )


def _aggregate_by_phase(tables: Tables, kickoffs: DataFrame) -> DataFrame:
    """Aggregate by entity, kickoff and phase. Games with the same kickoff time share totals.

    Mentions are pre-aggregated into time slices that never cross a phase boundary, so an entity on
    many watchlists contributes few rows per day to the range join instead of all its mentions.
    """
    tables = tables.during(*_get_covering_windows(kickoffs))
    tweets = _with_time_slices(tables.tweets, kickoffs)
    entities = store(kickoffs.select("entity_id").distinct())
    mentions = join_mentions(tables.about(entities).links, tables.sentiments, tweets)

    def to_epoch_day(micros: Column) -> Column:
        return floor_divide(micros, to_micros(DAY))

    phase_ranges = (
        F.struct(
            F.lit(name).alias("phase"),
            _phase_boundary_micros(start).alias("first"),
            _phase_boundary_micros(end).alias("end"),
        )
        for name, (start, end) in PHASES.items()
    )
    phase_start = F.col("first")
    phase_end = F.col("end")
    phase_days = kickoffs.select("*", F.inline(F.array(*phase_ranges))).withColumn(
        "day",
        F.explode(F.sequence(to_epoch_day(phase_start), to_epoch_day(phase_end - 1))),
    )
    return (
        compute_mention_totals(mentions, *SLICE_KEYS)
        .withColumn("day", to_epoch_day(F.col("slice")))
        .join(phase_days.hint("merge"), ["entity_id", "day"])
        .filter((F.col("slice") >= phase_start) & (F.col("slice") < phase_end))
        .groupBy(*_PHASE_KEYS)
        .agg(*distinct_counts(DISTINCT_COUNTS, phase_start), *sums(ENGAGEMENT_SUMS))
    )


def _phase_boundary_micros(hours: int) -> Column:
    """Return the kickoff time plus ``hours``, in microseconds since the epoch."""
    return F.unix_micros("kickoff_at") + to_micros(hours * HOUR)


def _get_covering_windows(kickoffs: DataFrame) -> list[TimeWindow]:
    """Return one window covering all game phases, or an empty list if there are no games."""
    start, end = kickoffs.agg(
        F.min(_phase_boundary_micros(min(_EDGES))),
        F.max(_phase_boundary_micros(max(_EDGES))),
    ).first()
    return [] if start is None else [TimeWindow(from_micros(start), from_micros(end))]


def _with_time_slices(tweets: DataFrame, kickoffs: DataFrame) -> DataFrame:
    """Assign tweets to 15-minute slices, or exact timestamps if a phase boundary splits a slice."""

    def floor_to_grain(micros: Column) -> Column:
        return micros - F.pmod(micros, to_micros(_GRAIN))

    boundary = F.col("edge")
    tweet_micros = F.unix_micros("tweet_date")
    boundaries = kickoffs.select(
        F.explode(F.array(*map(_phase_boundary_micros, _EDGES))).alias("edge")
    )
    split_slices = store(
        boundaries.filter(boundary != floor_to_grain(boundary))
        .select(floor_to_grain(boundary).alias("cut"))
        .distinct()
    )
    flagged_tweets = tweets.join(
        split_slices, floor_to_grain(tweet_micros) == F.col("cut"), "left"
    )
    return slice_tweets(
        flagged_tweets,
        F.when(F.col("cut").isNull(), floor_to_grain(tweet_micros)).otherwise(
            tweet_micros
        ),
    )

"""Point-in-time backtest of the hype score as a predictor of game results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.functions.calendar import latest_cutoff, next_cutoff, shift_timestamp
from terracetalk.functions.labels import NEGATIVE, POSITIVE
from terracetalk.operators.joins import skew_aware_join
from terracetalk.operators.mentions import join_mentions
from terracetalk.operators.ordering import with_running_aggregates
from terracetalk.operators.scoring import score_hype
from terracetalk.operators.window_totals import HALF_COUNTS
from terracetalk.sources.tables import Source, Tables, open_tables
from terracetalk.storage.scratch import store
from terracetalk.windows import CUTOFF_HOUR, DAY, TimeWindow, from_micros

SIDES = ("home", "away")
_END = "window_end_utc"


def hype_result_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate whether the team with the higher pre-game hype score won each completed game.

    Hype covers the 24 hours before the last daily cutoff at or before kickoff, using only rows that
    had arrived by that cutoff. ``running_hit_rate`` is the cumulative prediction accuracy up to and
    including each kickoff.
    """
    tables = open_tables(spark, source)
    games = tables.games.filter(
        F.col("kickoff_at").isNotNull()
        & (F.col("home_entity_id") != F.col("away_entity_id"))
        & (F.col("home_goals") >= 0)
        & (F.col("away_goals") >= 0)
    ).withColumn(_END, latest_cutoff("kickoff_at", F.lit(CUTOFF_HOUR)))
    hype = store(_point_in_time_hype(tables, games))
    for side in SIDES:
        side_hype = hype.toDF(
            f"{side}_entity_id", _END, f"{side}_mentions", f"{side}_hype"
        )
        games = games.join(side_hype, [f"{side}_entity_id", _END], "left")
    predictions = games.select(
        "game_id",
        "kickoff_at",
        _END,
        *(F.zeroifnull(f"{side}_mentions").alias(f"{side}_mentions") for side in SIDES),
        *(f"{side}_hype" for side in SIDES),
        _leading_side("hype").alias("pick"),
        _leading_side("goals").otherwise("draw").alias("result"),
    )
    return _with_hit_rate(
        store(predictions.withColumn("hit", F.col("pick") == F.col("result")))
    )


def _leading_side(metric: str) -> Column:
    home, away = (F.col(f"{side}_{metric}") for side in SIDES)
    return F.when(home > away, "home").when(away > home, "away")


def _point_in_time_hype(tables: Tables, games: DataFrame) -> DataFrame:
    """Compute each team's mention count and hype score as of each cutoff.

    Each tweet row maps to exactly one cutoff, so a single pass is enough.
    """
    min_cutoff, max_cutoff = games.agg(
        F.min(F.unix_micros(_END)), F.max(F.unix_micros(_END))
    ).first()
    windows = (
        []
        if min_cutoff is None
        else [TimeWindow(from_micros(min_cutoff) - DAY, from_micros(max_cutoff))]
    )
    team_ids = F.explode(F.array(*(f"{side}_entity_id" for side in SIDES))).alias(
        "entity_id"
    )
    tables = tables.during(*windows).about(games.select(team_ids).distinct())

    is_recent = F.col("tweet_date") >= shift_timestamp(_END, -DAY / 2)
    tweets = (
        tables.tweets.withColumn(_END, next_cutoff("tweet_date"))
        .filter(F.col("fetched_at") < F.col(_END))
        .groupBy("tweet_id", _END)
        .agg(
            F.bool_or(is_recent).alias("recent"),
            F.bool_or(~is_recent).alias("historic"),
        )
    )
    count_conditions = {
        "total_mentions": F.lit(True),
        "positive_mentions": F.col("sentiment") == POSITIVE,
        "negative_mentions": F.col("sentiment") == NEGATIVE,
    }
    half_window_counts = (
        F.count_if(F.col(half) & count_conditions[metric]).alias(name)
        for name, (half, metric) in HALF_COUNTS.items()
    )
    totals = (
        join_mentions(tables.links, tables.sentiments, tweets)
        .filter(F.greatest("linked_at", "scored_at") < F.col(_END))
        .select(
            "entity_id",
            _END,
            "link_id",
            "sentiment_id",
            "sentiment",
            "recent",
            "historic",
        )
        .distinct()
        .groupBy("entity_id", _END)
        .agg(F.count("*").alias("total_mentions"), *half_window_counts)
    )
    return score_hype(totals).select("entity_id", _END, "total_mentions", "hype_score")


def _with_hit_rate(predictions: DataFrame) -> DataFrame:
    kickoff_counts = predictions.groupBy("kickoff_at").agg(
        F.count_if("hit").alias("hits"), F.count("hit").alias("tries")
    )
    hit_count = F.col("hits")
    prediction_count = F.col("tries")
    running_totals = with_running_aggregates(
        kickoff_counts,
        [],
        "kickoff_at",
        "sum",
        old_hits=hit_count,
        old_tries=prediction_count,
    )
    hit_rate = F.try_divide(
        hit_count + F.col("old_hits"), prediction_count + F.col("old_tries")
    )
    hit_rates = running_totals.select("kickoff_at", hit_rate.alias("running_hit_rate"))
    return skew_aware_join(predictions, hit_rates, "kickoff_at").select(
        *predictions.columns, "running_hit_rate"
    )

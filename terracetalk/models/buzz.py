"""Detection of days on which an entity's mentions look manipulated.

Each day is compared with the entity's other days on three measures: volume, tone and tweet
engagement. Games and high-traffic days raise the expected volume. A volume spike alone is usually
news, so a day is flagged only if its tone or engagement is also anomalous, as with a burst of
one-sided posts that get no engagement.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from terracetalk.functions.calendar import utc_date
from terracetalk.functions.scores import log_scale, net_sentiment
from terracetalk.models.schedule import get_game_days
from terracetalk.operators.entities import get_active_entities
from terracetalk.operators.mentions import get_dated_mentions, aggregate_per_tweet
from terracetalk.sources.literals import create_literal_df
from terracetalk.sources.tables import Source, Tables, open_tables
from terracetalk.storage.scratch import materialize

MEASURES = ("volume", "tone", "engagement")

# Minimum standard deviation between normal days, on the natural log scale of all three measures.
MIN_OVERDISPERSION = 0.05

# Each entity's history is smoothed with this many pseudo-tweets of average tone and engagement.
PRIOR_TWEETS = 10

# The median of the square of a standard normal variable.
_CHI_SQUARED_MEDIAN = 0.455

_DAY_KEYS = ["entity_id", "day"]
_OUTPUT_COLUMNS = (
    *_DAY_KEYS,
    "has_game",
    "total_mentions",
    "tweet_count",
    "expected_tweets",
)
_SUM_COLUMNS = ("tweets", "tone", "engagement", "engagement_squares")


def unusual_buzz_detection(
    spark: SparkSession, source: Source, threshold: float = 3.0
) -> DataFrame:
    """Compute daily z-scores against each active entity's baseline and flag anomalous days.

    Every day with a mention is scored. The sparser an entity's history, the more its tone and
    engagement baselines shrink towards the global mean, so campaigns on rarely mentioned entities
    are detected too. For flagged days, ``reason`` names the stronger signal, tone or engagement.
    """
    deviations = materialize(_compute_baseline_deviations(open_tables(spark, source)))
    scored = deviations.select(*_OUTPUT_COLUMNS, *_z_scores(deviations))
    tone_z = F.col("tone_z")
    engagement_z = F.col("engagement_z")
    anomaly_score = F.least("volume_z", F.greatest(F.abs(tone_z), F.abs(engagement_z)))
    reason = (
        F.when(tone_z >= F.abs(engagement_z), "positive_wave")
        .when(-tone_z >= F.abs(engagement_z), "negative_wave")
        .when(engagement_z > 0, "inflated_engagement")
        .otherwise("hollow_volume")
    )
    flagged = anomaly_score >= threshold
    return scored.withColumns(
        {
            "anomaly_score": anomaly_score,
            "flagged": flagged,
            "reason": F.when(flagged, reason),
        }
    )


def _compute_baseline_deviations(tables: Tables) -> DataFrame:
    """Return one row per entity and day, with a :func:`_deviation` for each of :data:`MEASURES`."""
    games = materialize(get_game_days(tables))
    daily_stats = materialize(
        _aggregate_entity_days(tables).join(games, _DAY_KEYS, "left")
    )
    pooled = daily_stats.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in _SUM_COLUMNS)
    ).first()
    prior = {
        name: PRIOR_TWEETS * pooled[name] / max(pooled.tweets, 1)
        for name in _SUM_COLUMNS
    }

    tweets, history, expected = map(F.col, ("tweets", "history", "expected_tweets"))
    # Add a pseudo-count of 0.5, since an empty history does not imply an expected rate of zero.
    rate = F.when(
        F.col("other_exposure") > 0, (history + 0.5) / F.col("other_exposure")
    )
    sampling_variance = 1 / (1 + expected) + (expected / (1 + expected)) ** 2 / (
        history + 0.5
    )
    volume_deviation = _deviation(
        "volume", F.log1p(tweets) - F.log1p(expected), sampling_variance
    )
    has_enough_data = (F.least(tweets, history) >= PRIOR_TWEETS).alias("well_known")
    return (
        _with_exposure(daily_stats, games)
        .withColumn("history", _leave_one_out_sum("tweets"))
        .withColumns(
            {
                f"other_{name}": _leave_one_out_sum(name) + prior[name]
                for name in _SUM_COLUMNS
            }
        )
        .withColumn("expected_tweets", F.coalesce(rate * F.col("exposure"), tweets))
        .withColumns({"has_game": F.col("has_game").isNotNull(), "tweet_count": tweets})
        .select(
            *_OUTPUT_COLUMNS,
            has_enough_data,
            volume_deviation,
            _tone_deviation(),
            _engagement_deviation(),
        )
    )


def _aggregate_entity_days(tables: Tables) -> DataFrame:
    """Aggregate tweets per entity and day into sums that support leave-one-out baselines."""
    mentions = get_dated_mentions(tables, day=utc_date("tweet_date"))
    engagement = log_scale(F.col("peak_engagement"))
    return (
        aggregate_per_tweet(mentions, *_DAY_KEYS)
        .groupBy(*_DAY_KEYS)
        .agg(
            F.sum("total_mentions").alias("total_mentions"),
            F.count("*").alias("tweets"),
            F.sum(net_sentiment()).alias("tone"),
            F.sum(engagement).alias("engagement"),
            F.sum(engagement * engagement).alias("engagement_squares"),
        )
        .join(get_active_entities(tables.entities).select("entity_id"), "entity_id")
    )


def _with_exposure(daily_stats: DataFrame, games: DataFrame) -> DataFrame:
    """Add each day's ``exposure`` (relative expected volume) and ``other_exposure``.

    The latter is summed over the entity's other days, including those without mentions.
    """
    entity_totals = daily_stats.groupBy("entity_id").agg(F.sum("tweets").alias("size"))
    playing_totals = (
        games.join(entity_totals, "entity_id")
        .groupBy("day")
        .agg(F.sum("size").alias("playing"))
    )
    game_tweets = F.sum(F.when(F.col("has_game"), F.col("tweets"))).alias("in_games")
    daily_totals = daily_stats.groupBy("day").agg(
        F.sum("tweets").alias("tweets"), game_tweets
    )
    lift, levels = _fit_calendar_effects(
        daily_totals.join(playing_totals, "day", "left").fillna(0).collect()
    )

    levels_df = create_literal_df(
        daily_stats.sparkSession, levels.items(), "day date, level double"
    )
    game_levels = games.join(levels_df, "day").groupBy("entity_id").agg(F.sum("level"))
    exposure = F.col("level") * F.when(F.col("has_game"), lift).otherwise(1.0)
    total_exposure = sum(levels.values()) + (lift - 1) * F.zeroifnull("game_level")
    return (
        daily_stats.join(levels_df, "day")
        .join(game_levels.toDF("entity_id", "game_level"), "entity_id", "left")
        .withColumns(
            {"exposure": exposure, "other_exposure": total_exposure - exposure}
        )
    )


def _fit_calendar_effects(daily_totals: list[Row]) -> tuple[float, dict[date, float]]:
    """Estimate the game-day volume lift and each day's baseline level from one row per day.

    The lift compares entities with and without a game within each day (Mantel and Haenszel, 1959).
    """
    total_tweets = sum(row.tweets for row in daily_totals)
    shares = [(row, row.playing / total_tweets) for row in daily_totals]
    with_game = sum(row.in_games * (1 - share) for row, share in shares)
    without_game = sum((row.tweets - row.in_games) * share for row, share in shares)
    lift = (with_game + 1) / (without_game + 1)
    return lift, {
        row.day: row.tweets / (1 + (lift - 1) * share) for row, share in shares
    }


def _leave_one_out_sum(column: str) -> Column:
    return F.sum(column).over(Window.partitionBy("entity_id")) - F.col(column)


def _deviation(measure: str, residual: Column, sampling_variance: Column) -> Column:
    """Build a struct of a day's residual (``size``) and its sampling variance (``chance``)."""
    return F.struct(residual.alias("size"), sampling_variance.alias("chance")).alias(
        measure
    )


def _tone_deviation() -> Column:
    """Return the deviation in the log odds of positive tone, splitting neutral tweets evenly.

    Net sentiment is bounded by -1 and 1, so on that scale even a fully one-sided day is no outlier.
    """

    def smoothed_counts(tweets_col: str, tone_col: str) -> list[Column]:
        return [
            (F.col(tweets_col) + sign * F.col(tone_col) + 1) / 2 for sign in (1, -1)
        ]

    pos, neg = smoothed_counts("tweets", "tone")
    baseline_pos, baseline_neg = smoothed_counts("other_tweets", "other_tone")
    sampling_variance = 1 / pos + 1 / neg + 1 / baseline_pos + 1 / baseline_neg
    return _deviation(
        "tone", F.log(pos / neg) - F.log(baseline_pos / baseline_neg), sampling_variance
    )


def _engagement_deviation() -> Column:
    """Return the deviation in mean log engagement per tweet."""
    tweets = F.col("tweets")
    other_tweets = F.col("other_tweets")
    baseline = F.col("other_engagement") / other_tweets
    variance = F.col("other_engagement_squares") / other_tweets - baseline * baseline
    sampling_variance = variance * (1 / tweets + 1 / other_tweets)
    return _deviation(
        "engagement", F.col("engagement") / tweets - baseline, sampling_variance
    )


def _z_scores(deviations: DataFrame) -> list[Column]:
    """Return a z-score column for each measure, adjusted for overdispersion.

    Overdispersion is estimated from the median, so manipulated days do not inflate it. Days with
    few tweets or little history are scored but excluded from the estimate, because sampling noise
    dominates them.
    """
    deviation_cols = [F.col(measure) for measure in MEASURES]
    excess_variances = (
        F.percentile_approx(dev.size**2 / _CHI_SQUARED_MEDIAN - dev.chance, 0.5)
        for dev in deviation_cols
    )
    medians = deviations.filter("well_known").agg(*excess_variances).first()
    overdispersions = (
        max(round(value or 0.0, 3), MIN_OVERDISPERSION**2) for value in medians
    )
    return [
        (dev.size / F.sqrt(dev.chance + overdispersion)).alias(f"{measure}_z")
        for measure, dev, overdispersion in zip(
            MEASURES, deviation_cols, overdispersions, strict=True
        )
    ]

"""Next-day mention forecasts based on an entity's baseline volume and game schedule."""

import json
from collections import Counter
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terracetalk.functions.calendar import utc_date
from terracetalk.models.linear import feature_vector, weighted_sum
from terracetalk.models.schedule import get_game_days
from terracetalk.operators.dealing import repartition_by_keys, estimate_partitions
from terracetalk.operators.entities import get_active_entities
from terracetalk.operators.mentions import count_mentions, get_dated_mentions
from terracetalk.sources.tables import Source, Tables, open_tables
from terracetalk.storage.scratch import materialize
from terracetalk.windows import DAY


def mention_forecast(
    spark: SparkSession,
    source: Source,
    first_day: date,
    last_day: date,
    level_days: int = 28,
) -> DataFrame:
    """Return one-day-ahead forecasts and actual mentions for every active entity and day.

    A single regression for all entities is trained on the days with mentions before ``first_day``.
    A forecast uses only the schedule and past mentions: the previous day's count and the entity's
    baseline level over the last ``level_days``.
    """
    series = materialize(
        _build_daily_series(open_tables(spark, source), first_day, last_day, level_days)
    )
    is_training = F.col("day") < F.lit(first_day)
    return series.filter(~is_training).select(
        "entity_id",
        F.col("day").alias("forecast_day"),
        "actual_mentions",
        "previous_mentions",
        F.greatest(_fit_forecast(series.filter(is_training)), F.lit(0.0)).alias(
            "predicted_mentions"
        ),
    )


def _build_daily_series(
    tables: Tables, first_day: date, last_day: date, level_days: int
) -> DataFrame:
    """Build a zero-filled daily mention series with lagged features for each active entity.

    ``level`` is the entity's share of recent mentions times the typical daily volume. Days with
    very little source data, such as those before ingestion was complete, do not lower it.
    """
    mentions = get_dated_mentions(tables, day=utc_date("tweet_date")).filter(
        F.col("day") <= last_day
    )
    counts = materialize(count_mentions(mentions, "entity_id", "day"))
    entity_window = Window.partitionBy("entity_id").orderBy(F.unix_date("day"))
    actual = F.zeroifnull("total_mentions")

    def sum_trailing_mentions(num_days: int) -> Column:
        return F.zeroifnull(
            F.sum(actual).over(entity_window.rangeBetween(-num_days, -1))
        )

    calendar = _build_calendar(counts, first_day, last_day, level_days)
    entity_days = get_active_entities(tables.entities).select(
        "entity_id", F.inline(calendar)
    )
    num_partitions = estimate_partitions(tables.spark, entity_days.count())
    keys = ["entity_id", "day"]
    entity_days, daily_counts, game_days = (
        repartition_by_keys(df, num_partitions, *keys)
        for df in (entity_days, counts, get_game_days(tables))
    )
    series = entity_days.join(daily_counts, keys, "left").join(game_days, keys, "left")
    return repartition_by_keys(series, num_partitions, "entity_id").select(
        *keys,
        "has_game",
        "steadiness",
        actual.alias("actual_mentions"),
        sum_trailing_mentions(1).alias("previous_mentions"),
        (sum_trailing_mentions(level_days) * F.col("typical_share")).alias("level"),
    )


def _build_calendar(
    counts: DataFrame, first_day: date, last_day: date, level_days: int
) -> Column:
    """Build an array with a struct for each ``day`` that has mentions or is in the forecast range.

    ``typical_share`` is the typical (volume-weighted mean) daily volume as a share of the total in
    the preceding ``level_days``. ``steadiness`` falls from 1 to 0 as the day's own volume deviates
    from that typical volume.
    """
    daily_totals = Counter(
        dict(counts.groupBy("day").agg(F.sum("total_mentions")).collect())
    )
    forecast_days = (
        first_day + offset * DAY for offset in range((last_day - first_day).days + 1)
    )
    days = []
    for day in sorted({*daily_totals, *forecast_days}):
        recent_totals = [
            daily_totals[day - lag * DAY] for lag in range(1, level_days + 1)
        ]
        typical_volume = sum(mentions**2 for mentions in recent_totals) / max(
            sum(recent_totals), 1
        )
        steadiness = min(typical_volume, daily_totals[day]) / max(
            typical_volume, daily_totals[day], 1
        )
        share = typical_volume / max(sum(recent_totals), 1)
        days.append(
            {"day": day.isoformat(), "typical_share": share, "steadiness": steadiness}
        )
    schema = "array<struct<day: date, typical_share: double, steadiness: double>>"
    return F.from_json(F.lit(json.dumps(days)), schema)


def _fit_forecast(training: DataFrame) -> Column:
    """Return the fitted forecast expression, or ``level`` if the target is empty or constant."""
    level = F.col("level")
    training = training.filter(level > 0)
    if training.agg(F.count_distinct("actual_mentions")).first()[0] < 2:
        return level
    features = [level, F.when(F.col("has_game"), level), F.col("previous_mentions")]
    # Variance grows with the count, so without weights the biggest club would dominate the fit.
    examples = training.select(
        feature_vector(features),
        F.col("actual_mentions").alias("label"),
        (F.col("steadiness") / (1 + level)).alias("weight"),
    )
    model = LinearRegression(solver="normal", weightCol="weight", regParam=1e-6).fit(
        examples
    )
    return weighted_sum(features, model.coefficients.toArray(), model.intercept)

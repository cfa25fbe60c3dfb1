"""Compute interest and hype scores from activity counts."""

from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

from terracetalk.functions import scores
from terracetalk.functions.numbers import (
    finite_or_zero,
    parse_number,
    ratio,
    round_score,
)
from terracetalk.operators.joins import skew_aware_join
from terracetalk.operators.window_totals import HALF_COUNTS, compute_window_totals
from terracetalk.schemas import ACTIVITY_COUNTS, INTEREST_COLUMNS
from terracetalk.sources.tables import Tables
from terracetalk.windows import TimeWindow

# Decimal places of each score.
DECIMAL_PLACES = {
    "sentiment_score": 3,
    "avg_engagement_per_tweet": 2,
    "engagement_score": 3,
    "positive_sentiment_pct": 2,
    "negative_sentiment_pct": 2,
    "interest_rate": 2,
    "hype_score": 2,
}


def numeric_counts(rows: DataFrame) -> dict[str, Column]:
    """Return numeric casts of the count columns in ``rows``; null and invalid values become 0."""
    dtypes = {field.name: field.dataType for field in rows.schema}
    return {
        col: _as_number(F.col(col), dtypes[col])
        for col in ACTIVITY_COUNTS
        if col in dtypes
    }


def coerce_metrics(rows: DataFrame) -> DataFrame:
    """Cast the count columns to numeric types: integers to long, everything else to double."""
    return rows.withColumns(numeric_counts(rows))


def with_interest_metrics(rows: DataFrame) -> DataFrame:
    """Coerce the counts and append the seven interest columns.

    Each step uses the rounded results of the previous step.
    """
    counts = coerce_metrics(rows).withColumn(
        "total_engagement", scores.total_engagement()
    )
    base_columns = [name for name in rows.columns if name not in INTEREST_COLUMNS]
    return reduce(_with_scores, _interest_steps(), counts).select(
        *base_columns, *INTEREST_COLUMNS
    )


def score_hype(rows: DataFrame) -> DataFrame:
    """Append ``hype_score`` to rows that have half-window counts. A missing total counts as 0."""
    total = numeric_counts(rows).get("total_mentions", F.lit(0))
    hype = scores.hype_score(total, F.col("recent_mentions"), scores.sentiment_trend())
    return _with_scores(rows, {"hype_score": hype})


def with_hype_score(rows: DataFrame, tables: Tables, window: TimeWindow) -> DataFrame:
    """Append ``recent_mentions`` and ``hype_score`` to rows with precomputed totals.

    Each entity's half-window counts are computed from ``tables``. A row without an ``entity_id``
    gets 0 in both columns.
    """
    if "entity_id" not in rows.columns:
        defaults = {"recent_mentions": F.lit(0).cast("long"), "hype_score": F.lit(0.0)}
        return rows.withColumns(defaults)
    rows = rows.drop("hype_score", *HALF_COUNTS)
    filtered_tables = tables.about(rows.select("entity_id").distinct())
    half_totals = compute_window_totals(filtered_tables, [window]).select(
        "entity_id", *HALF_COUNTS
    )
    joined = skew_aware_join(rows, half_totals, "entity_id", "left").fillna(
        0, list(HALF_COUNTS)
    )
    hype = F.when(F.col("entity_id").isNull(), 0.0).otherwise(F.col("hype_score"))
    return score_hype(joined).select(
        *rows.columns, "recent_mentions", hype.alias("hype_score")
    )


def _as_number(column: Column, dtype: DataType) -> Column:
    if isinstance(dtype, IntegralType):
        return F.zeroifnull(column.cast("long"))
    if isinstance(dtype, StringType):
        return parse_number(column)
    return finite_or_zero(column.try_cast("double"))


@cache
def _interest_steps() -> tuple[dict[str, Column], ...]:
    """Return the expressions for the interest columns, in dependency order."""
    ratios = {
        "sentiment_score": scores.net_sentiment(),
        "avg_engagement_per_tweet": ratio(
            F.col("total_engagement"), F.col("tweet_count")
        ),
        "positive_sentiment_pct": scores.mention_share(F.col("positive_mentions"))
        * 100,
        "negative_sentiment_pct": scores.mention_share(F.col("negative_mentions"))
        * 100,
    }
    engagement = scores.saturation(
        F.col("avg_engagement_per_tweet"), scores.FULL_ENGAGEMENT
    )
    interest = scores.interest_rate(
        F.col("total_mentions"), F.col("sentiment_score"), F.col("engagement_score")
    )
    return ratios, {"engagement_score": engagement}, {"interest_rate": interest}


@cache
def _round_score_column(score: str) -> Column:
    return round_score(F.col(score), DECIMAL_PLACES[score])


def _with_scores(rows: DataFrame, formulas: dict[str, Column]) -> DataFrame:
    rounded = {name: _round_score_column(name) for name in formulas}
    # Scores are never null. Marking them non-nullable keeps the generated method small enough
    # for JIT compilation.
    unrounded = {
        name: F.coalesce(formula, F.lit(0.0)) for name, formula in formulas.items()
    }
    return rows.withColumns(unrounded).withColumns(rounded)

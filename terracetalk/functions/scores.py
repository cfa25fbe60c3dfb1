"""Formulas for the report scores, before rounding.

Floating-point arithmetic is not associative, so operation order is part of each definition.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from terracetalk.functions.numbers import ratio, truncate

# Weight of each score component, in points.
INTEREST_POINTS = {"volume": 40, "tone": 30, "engagement": 30}
HYPE_POINTS = {"momentum": 50, "trend": 30, "volume": 20}

# Thresholds at which a component saturates.
FULL_INTEREST_MENTIONS = 1000
FULL_HYPE_MENTIONS = 500
FULL_ENGAGEMENT = 1000


def saturation(value: Column, threshold: int) -> Column:
    """Return ``value / threshold``, capped at 1."""
    return F.least(value / threshold, F.lit(1.0))


def _to_unit_interval(value: Column) -> Column:
    """Rescale a value from [-1, 1] to [0, 1]."""
    return (value + 1) / 2


def mention_share(count: Column) -> Column:
    """Return ``count`` as a fraction of ``total_mentions``, or 0 if there are no mentions."""
    return ratio(count, F.col("total_mentions"))


def net_sentiment() -> Column:
    """Return positive minus negative mentions, as a fraction of all mentions."""
    return mention_share(F.col("positive_mentions") - F.col("negative_mentions"))


def total_engagement() -> Column:
    """Sum the retweet, like and reply totals."""
    return F.col("total_retweets") + F.col("total_likes") + F.col("total_replies")


def log_scale(engagement: Column) -> Column:
    """Log-transform heavy-tailed engagement for models. Null and non-positive values map to 0."""
    return F.log1p(F.greatest(engagement, F.lit(0)))


def interest_rate(
    mentions: Column, sentiment_score: Column, engagement_score: Column
) -> Column:
    """Score interest in an entity from 0 to 100, based on volume, sentiment and engagement."""
    return (
        saturation(truncate(mentions), FULL_INTEREST_MENTIONS)
        * INTEREST_POINTS["volume"]
        + _to_unit_interval(sentiment_score) * INTEREST_POINTS["tone"]
        + engagement_score * INTEREST_POINTS["engagement"]
    )


@cache
def sentiment_trend() -> Column:
    """Return net sentiment in the window's recent half minus its historic half, from -2 to 2."""
    recent, historic = (
        ratio(
            F.col(f"{half}_positive") - F.col(f"{half}_negative"),
            F.col(f"{half}_mentions"),
        )
        for half in ("recent", "historic")
    )
    return recent - historic


def hype_score(mentions: Column, recent_mentions: Column, trend: Column) -> Column:
    """Score how fast attention is growing. The result is unclamped and can fall outside 0-100."""
    mentions = truncate(mentions)
    return (
        ratio(recent_mentions, mentions) * HYPE_POINTS["momentum"]
        + _to_unit_interval(trend) * HYPE_POINTS["trend"]
        + saturation(mentions, FULL_HYPE_MENTIONS) * HYPE_POINTS["volume"]
    )

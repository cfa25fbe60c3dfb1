"""Expressions for sentiment labels and tweet engagement counters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels must match exactly. Other values count toward total mentions but not toward any label.
POSITIVE = "positive"
NEGATIVE = "negative"
NEUTRAL = "neutral"
LABELS = (POSITIVE, NEGATIVE, NEUTRAL)
OTHER = "other"

COUNTERS = ("retweet_count", "like_count", "reply_count")


def has_known_label() -> Column:
    """Check whether ``sentiment`` is one of ``LABELS``. Never returns null."""
    return F.col("sentiment").isNotNull() & F.col("sentiment").isin(*LABELS)


def label_or_other() -> Column:
    """Return ``sentiment``, mapping unknown labels and nulls to ``other``."""
    return F.when(has_known_label(), F.col("sentiment")).otherwise(OTHER)


def has_valid_confidence() -> Column:
    """Check whether ``confidence`` is in [0, 1]. Returns null for null input."""
    return F.col("confidence").between(0, 1)


def count_by_sentiment() -> list[Column]:
    """Return aggregate expressions for the total and per-label row counts."""
    label_counts = (
        F.count_if(F.col("sentiment") == label).alias(f"{label}_mentions")
        for label in LABELS
    )
    return [F.count("*").alias("total_mentions"), *label_counts]


def engagement() -> Column:
    """Sum a tweet row's retweets, likes and replies, treating nulls as 0."""
    retweets, likes, replies = map(F.zeroifnull, COUNTERS)
    return retweets + likes + replies


def has_negative_counter() -> Column:
    """Check whether any of a tweet row's counters is negative. Never returns null."""
    return F.least(*COUNTERS, F.lit(0)) < 0

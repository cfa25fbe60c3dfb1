"""Sentiment aggregations that do not need a join to tweets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terracetalk.functions.labels import label_or_other


def get_first_and_last_labels(sentiments: DataFrame, *keys: str) -> DataFrame:
    """Return one row per link with its ``first`` and ``last`` scoring and a ``rescored`` flag.

    A scoring is a struct of ``scored_at``, ``sentiment_id``, ``label`` and ``confidence``, ordered
    by the first two fields. ``keys`` are additional link columns to keep.
    """
    scoring = F.struct(
        "scored_at", "sentiment_id", label_or_other().alias("label"), "confidence"
    )
    return (
        sentiments.filter(F.col("link_id").isNotNull())
        .groupBy("link_id", *keys)
        .agg(F.min(scoring).alias("first"), F.max(scoring).alias("last"))
        .withColumn(
            "rescored", F.col("first.sentiment_id") != F.col("last.sentiment_id")
        )
    )

"""Audit of score saturation, where activity exceeds the scores' fixed scales."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.functions.scores import (
    FULL_ENGAGEMENT,
    FULL_HYPE_MENTIONS,
    FULL_INTEREST_MENTIONS,
)
from terracetalk.plans.reports import all_reports
from terracetalk.sources.tables import Source


def score_cap_audit(spark: SparkSession, source: Source, as_of: datetime) -> DataFrame:
    """Count the rows exceeding each limit per daily report, with their share of its mentions.

    Above a cap, more activity no longer raises a score, so the score cannot distinguish those rows.
    """
    mentions = F.col("total_mentions")
    limit_checks = {
        "interest_volume": mentions > FULL_INTEREST_MENTIONS,
        "hype_volume": mentions > FULL_HYPE_MENTIONS,
        "engagement": F.col("avg_engagement_per_tweet") > FULL_ENGAGEMENT,
        "hype_range": ~F.col("hype_score").between(0, 100),
    }
    over_limit_mentions = F.sum(F.when(F.col("beyond"), mentions).otherwise(0))
    return (
        all_reports(spark, source, as_of)
        .withColumns(limit_checks)
        .unpivot(
            ["report", "total_mentions"], list(limit_checks), "limit_name", "beyond"
        )
        .groupBy("report", "limit_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("beyond").alias("rows_beyond"),
            (over_limit_mentions / F.sum(mentions)).alias("mention_share"),
        )
    )

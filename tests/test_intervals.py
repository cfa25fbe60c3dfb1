"""Test bootstrap confidence intervals against NumPy resampling of each report row's tweets."""

from collections import defaultdict
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from terracetalk import open_tables
from terracetalk.insights.intervals import score_confidence_intervals
from terracetalk.operators import resampling
from terracetalk.operators.resampling import compute_bootstrap_sums
from terracetalk.schemas import FACT_TABLES
from tests.samples import RUN_TIME
from tests.support import assert_same_rows, collect_rows, run_sql

TWEETS_OF_REPORT_ROWS = """
    SELECT report, entity_id, sum(engagement)::BIGINT AS engagement,
        count(DISTINCT sentiment_id) AS mentions,
        count(DISTINCT positive_id) - count(DISTINCT negative_id) AS net,
        count(DISTINCT sentiment_id) FILTER (recent) AS new_mentions,
        count(DISTINCT positive_id) FILTER (recent)
            - count(DISTINCT negative_id) FILTER (recent) AS new_net,
        count(DISTINCT sentiment_id) FILTER (NOT recent) AS old_mentions,
        count(DISTINCT positive_id) FILTER (NOT recent)
            - count(DISTINCT negative_id) FILTER (NOT recent) AS old_net
    FROM (
        SELECT *, tweet_date - window_start_utc >= window_end_utc - tweet_date AS recent
        FROM {{all_reports}} JOIN {{mention_rows}} USING (entity_id)
        WHERE tweet_date >= window_start_utc AND tweet_date < window_end_utc
    )
    GROUP BY report, entity_id, tweet_id ORDER BY ALL
"""


def reference_resamples(tweets: np.ndarray) -> dict[str, np.ndarray]:
    indices = np.random.default_rng(0).integers(len(tweets), size=(10_000, len(tweets)))
    engagement, mentions, net, new, new_net, old, old_net = (
        c[indices].sum(1) for c in tweets.T
    )
    engagement_score = np.minimum((engagement / len(tweets)).round(2) / 1000, 1).round(
        3
    )
    sentiment = (net / mentions).round(3)
    trend = new_net / np.maximum(new, 1) - old_net / np.maximum(old, 1)
    return {
        "interest": np.minimum(mentions / 1000, 1) * 40
        + (sentiment + 1) * 15
        + engagement_score * 30,
        "hype": new / mentions * 50
        + (trend + 1) * 15
        + np.minimum(mentions / 500, 1) * 20,
    }


def test_bounds_approximate_reference_percentiles(spark, awkward_source):
    actual = score_confidence_intervals(spark, awkward_source, RUN_TIME).toArrow()
    shared_columns = [
        "report",
        "entity_id",
        "tweet_count",
        "interest_rate",
        "hype_score",
    ]
    reports = run_sql(awkward_source, "FROM {{all_reports}}")
    assert_same_rows(actual.select(shared_columns), reports.select(shared_columns))

    tweets, mismatched_keys = defaultdict(list), set()
    for report, entity_id, *totals in collect_rows(
        run_sql(awkward_source, TWEETS_OF_REPORT_ROWS)
    ):
        tweets[report, entity_id].append(totals)
    for row in actual.to_pylist():
        key = row["report"], row["entity_id"]
        for name, scores in reference_resamples(np.array(tweets[key])).items():
            low = row[f"{name}_low"]
            high = row[f"{name}_high"]
            limits = np.percentile(scores, [2, 8, 92, 98], method="inverted_cdf")
            low_min, low_max, high_min, high_max = limits + [-0.01, 0.01, -0.01, 0.01]
            assert low <= high
            if not (low_min <= low <= low_max and high_min <= high <= high_max):
                mismatched_keys.add(key)
        if row["tweet_count"] == 1:
            assert row["interest_low"] == row["interest_rate"] == row["interest_high"]
            assert row["hype_low"] == row["hype_score"] == row["hype_high"]
    assert len(mismatched_keys) <= 0.03 * len(actual)

    tables = open_tables(spark, awkward_source)
    shuffled = {
        table: tables.read(table).orderBy(F.rand(1)).repartition(3)
        for table in FACT_TABLES
    }
    assert_same_rows(
        score_confidence_intervals(spark, tables.replace(shuffled), RUN_TIME), actual
    )


def test_group_split_across_blocks_preserves_bootstrap_distribution(spark):
    value = F.when(F.col("id") == 0, 10**9).otherwise(F.col("id") % 500).alias("value")
    df = spark.range(20_000).select(F.lit(7).alias("key"), F.lit(1).alias("one"), value)
    with mock.patch.object(resampling, "PROFILES_PER_BLOCK", 16):
        sums = compute_bootstrap_sums(df, ["key"], ["one", "value"], 4000).toArrow()
    assert sums["one"].to_pylist() == [20_000] * 4000
    outliers, remainders = np.divmod(sums["value"].to_numpy(), 10**9)
    assert np.bincount(outliers)[:3] / 4000 == pytest.approx(
        np.exp(-1) / [1, 1, 2], abs=0.03
    )
    assert remainders.std() == pytest.approx(
        np.arange(500).std() * 20_000**0.5, rel=0.05
    )


def test_empty_source_returns_no_intervals(spark, make_source):
    assert score_confidence_intervals(spark, make_source(), RUN_TIME).collect() == []

"""Test that mean confidence is bitwise identical regardless of partitioning or batching."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from terracetalk import open_tables
from terracetalk.functions.exact_sums import combine_sum_parts, split_for_sum
from terracetalk.operators.mentions import sums
from terracetalk.plans.reports import all_reports
from terracetalk.schemas import FACT_TABLES
from terracetalk.sources.literals import create_literal_df
from terracetalk.streaming.replay import replay
from terracetalk.streaming.totals import LiveReports
from tests.samples import RUN_TIME
from tests.support import collect_rows, sql_settings


def compute_group_sums(
    spark, groups: list[list[float | None]], seed: int = 0
) -> list[float]:
    rows = [
        (group_id, value) for group_id, values in enumerate(groups) for value in values
    ]
    random.Random(seed).shuffle(rows)
    sum_parts = split_for_sum("total", F.col("value"), F.lit(1))
    df = create_literal_df(spark, rows, "number int, value double").withColumns(
        sum_parts
    )
    totals_df = (
        df.groupBy("number")
        .agg(*sums(sum_parts))
        .select("number", combine_sum_parts("total"))
    )
    return [total for _, total in sorted(totals_df.collect())]


def test_sums_are_order_independent_and_accurate_to_one_ulp(spark):
    rng = random.Random(1)
    scales = [1, 1, 100, -1, 0.01]
    groups = [[rng.uniform(0.3, 1) * scale for scale in scales * 60] for _ in range(40)]
    actual = compute_group_sums(spark, groups)
    assert actual == compute_group_sums(spark, groups, seed=1)
    for total, values in zip(actual, groups):
        assert abs(Fraction(total) - sum(map(Fraction, values))) <= math.ulp(total)


def test_sums_preserve_extreme_and_special_values(spark):
    single_values = [
        0.1,
        -0.7,
        75.3,
        0.0,
        1e-9 / 3,
        5e-324,
        1024.0,
        1e300,
        -math.inf,
        None,
    ]
    mixed_groups = [[1e16, 0.25, -1e16], [0.5, None], [0.5, math.nan]]
    actual = compute_group_sums(
        spark, [[value] for value in single_values] + mixed_groups
    )
    assert actual == [*single_values, 0.25, 0.5, pytest.approx(math.nan, nan_ok=True)]


def test_avg_confidence_is_bitwise_identical_across_partitions_and_batches(
    spark, small_source
):
    def collect_means(reports_df):
        return sorted(
            collect_rows(reports_df.select("report", "entity_id", "avg_confidence"))
        )

    tables = open_tables(spark, small_source)
    expected = collect_means(all_reports(spark, tables, RUN_TIME))
    repartitioned = tables.replace(
        {table: tables.read(table).repartition(5) for table in FACT_TABLES}
    )
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert collect_means(all_reports(spark, repartitioned, RUN_TIME)) == expected
    assert (
        collect_means(
            replay(LiveReports, spark, tables, load_rows=1300, as_of=RUN_TIME)
        )
        == expected
    )

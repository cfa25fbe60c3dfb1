"""Test the physical plan properties that determine scalability on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from terracetalk import open_tables
from terracetalk.insights.games import game_phase_metrics
from terracetalk.insights.rankings import top_tweets_per_entity
from terracetalk.operators.joins import build_key_range_filter
from terracetalk.operators.mentions import get_dated_mentions
from terracetalk.operators.window_totals import compute_window_totals
from terracetalk.plans.lineups import load_lineup_files
from terracetalk.plans.metrics import hype_scores
from terracetalk.plans.reports import all_reports
from terracetalk.schemas import FACT_TABLES, LINKS, SENTIMENTS, TWEETS
from terracetalk.sources.tables import JOIN_ALIASES
from tests.samples import CUMULATIVE_WINDOW, RUN_TIME
from tests.support import physical_plan, sql_settings

# Make Spark plan the small test tables as if they were very large.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.maxMetadataStringLength": "2000",
}


@pytest.fixture(autouse=True)
def as_if_huge(spark):
    with sql_settings(spark, LARGE_TABLE_CONF):
        yield


def find_file_scans(df, table):
    return re.findall(rf"FileScan .*/{table}\.parquet.*", physical_plan(df))


def test_four_reports_share_one_pruned_scan_of_each_fact_table(spark, small_source):
    df = all_reports(spark, small_source, RUN_TIME)
    (tweets,), (links,), (sentiments,) = (
        find_file_scans(df, table) for table in FACT_TABLES
    )
    assert "GreaterThanOrEqual(tweet_date" in tweets
    assert "LessThan(tweet_date" in tweets
    assert "GreaterThanOrEqual(tweet_id" in links
    assert "GreaterThanOrEqual(tweet_about_entity_id" in sentiments
    assert "Broadcast" not in physical_plan(df)


def test_report_plan_has_no_window_operator(spark, small_source):
    plan = physical_plan(all_reports(spark, small_source, RUN_TIME))
    assert "Window" not in plan


def test_game_phases_push_down_tweet_date_filters(spark, small_source):
    (tweet_scan,) = find_file_scans(game_phase_metrics(spark, small_source), TWEETS)
    assert "GreaterThanOrEqual(tweet_date" in tweet_scan
    assert "LessThan(tweet_date" in tweet_scan


def test_game_phases_never_broadcast_watchlists(spark, awkward_source):
    def find_broadcasts(node):
        if node.nodeName() == "BroadcastExchange":
            yield node.toString()
        for index in range(node.children().size()):
            yield from find_broadcasts(node.children().apply(index))

    no_aqe_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1m",
        "spark.sql.adaptive.enabled": "false",
    }
    with sql_settings(spark, no_aqe_conf):
        plan = (
            game_phase_metrics(spark, awkward_source)
            ._jdf.queryExecution()
            .executedPlan()
        )
    assert not any("watchlists" in subtree for subtree in find_broadcasts(plan))


def test_outlier_ids_do_not_widen_key_range_filter(spark):
    keys_df = spark.range(9000, 9500).union(
        spark.sql(f"VALUES (-7), (3), ({2**63 - 1}), (NULL)")
    )
    assert (
        spark.range(-100, 20_000).filter(build_key_range_filter(keys_df, "id")).count()
        == 502
    )
    assert keys_df.filter(build_key_range_filter(keys_df, "id")).count() == 503


def test_unused_columns_are_pruned(spark, small_source):
    plan = physical_plan(hype_scores(spark, small_source, CUMULATIVE_WINDOW))
    assert not re.search("like_count|confidence|fetched_at|geo_city", plan)


def test_lineup_files_are_split_once_and_not_shuffled(spark, small_source):
    plan = physical_plan(load_lineup_files(spark, small_source))
    assert "Exchange" not in plan
    assert plan.count("regexp_replace(content") == 2


def test_top_n_limit_is_applied_before_shuffle(spark, small_source):
    plan = physical_plan(top_tweets_per_entity(spark, small_source, CUMULATIVE_WINDOW))
    assert re.search("WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    ("table", "key"), [(LINKS, "tweet_id"), (SENTIMENTS, "tweet_about_entity_id")]
)
def test_hot_key_triggers_aqe_skew_join(spark, medium_source, table, key):
    tables = open_tables(spark, medium_source)
    mention_in_window = get_dated_mentions(tables, CUMULATIVE_WINDOW).first()
    hot_id = mention_in_window[JOIN_ALIASES[table].get(key, key)]
    skewed_key = F.when(F.xxhash64("id") % 3 == 0, hot_id).otherwise(F.col(key))
    skewed_df = tables.read(table).withColumn(key, skewed_key).repartition(4)
    totals_df = compute_window_totals(
        tables.replace({table: skewed_df}), [CUMULATIVE_WINDOW]
    )
    totals_df.collect()
    assert "skew=true" in physical_plan(totals_df)

"""Tests for the batch jobs that maintain stored tables: results, reruns and failure recovery."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from terracetalk import open_tables
from terracetalk.functions.calendar import time_range_filters
from terracetalk.jobs import backfill, counters, extract, facts, history
from terracetalk.plans.metrics import league_metrics
from terracetalk.quality.integrity import source_integrity_audit
from terracetalk.schemas import (
    FACT_TABLES,
    NAMED_REPORT_SCHEMA,
    SENTIMENTS,
    SOURCE_SCHEMAS,
    TWEETS,
)
from terracetalk.storage.versioned import VersionedTable
from tests.samples import CUMULATIVE_WINDOW, jan_utc
from tests.support import (
    Stopped,
    assert_matches_definition,
    physical_plan,
    collect_rows,
    stopping_before_commit,
)


def test_extract_can_be_used_as_source(spark, awkward_source, tmp_path):
    summary_df = extract.source_window_extract(
        spark, awkward_source, CUMULATIVE_WINDOW, str(tmp_path)
    )
    assert_matches_definition(summary_df, awkward_source, "source_window_extract")
    metrics_df = league_metrics(spark, tmp_path, CUMULATIVE_WINDOW)
    assert_matches_definition(metrics_df, awkward_source, "league_metrics")


def test_single_day_fact_rerun_overwrites_only_that_partition(
    spark, awkward_source, tmp_path
):
    facts_df = facts.mention_fact_table(spark, awkward_source, str(tmp_path))
    assert_matches_definition(facts_df, awkward_source, "mention_fact_table")
    day = date(2024, 1, 28)
    partition_df = spark.read.parquet(str(tmp_path)).filter(F.col("tweet_day") == day)
    assert "PartitionFilters: [isnotnull(tweet_day" in physical_plan(partition_df)
    total_rows = facts_df.count()
    partition_rows = partition_df.count()
    assert partition_rows == facts_df.filter(F.col("tweet_day") == day).count() > 0

    tables = open_tables(spark, awkward_source)
    tables_without_tweets = tables.replace({TWEETS: tables.tweets.limit(0)})
    without_day_df = facts.mention_fact_table(
        spark, tables_without_tweets, str(tmp_path), day
    )
    assert without_day_df.count() == total_rows - partition_rows
    restored_df = facts.mention_fact_table(spark, awkward_source, str(tmp_path), day)
    assert_matches_definition(restored_df, awkward_source, "mention_fact_table")
    assert set(without_day_df.inputFiles()) < set(restored_df.inputFiles())
    assert spark.read.parquet(str(tmp_path)).count() == total_rows


def test_backfill_resumes_without_reprocessing_cutoffs(spark, awkward_source, tmp_path):
    def run_backfill():
        date_range = date(2024, 1, 1), date(2024, 1, 31)
        return backfill.report_backfill(
            spark, awkward_source, *date_range, output_dir=str(tmp_path)
        )

    with stopping_before_commit(2), pytest.raises(Stopped):
        run_backfill()
    partial_df = VersionedTable(spark, str(tmp_path)).read()
    assert partial_df.columns == NAMED_REPORT_SCHEMA.names

    resumed_df = run_backfill()
    assert_matches_definition(resumed_df, awkward_source, "report_backfill")
    assert set() < set(partial_df.inputFiles()) < set(resumed_df.inputFiles())
    assert set(run_backfill().inputFiles()) == set(resumed_df.inputFiles())


def test_history_restates_only_recent_days(spark, awkward_source, tmp_path):
    def upsert_history(run_times):
        return history.report_history_upsert(
            spark, awkward_source, run_times, output_dir=str(tmp_path)
        )

    *earlier_runs, latest_run = (jan_utc(f"{day} 09:00") for day in range(25, 30))
    upsert_history(earlier_runs)
    finalized_files = (
        history.history_table(spark, str(tmp_path))
        .read([date(2024, 1, 26)])
        .inputFiles()
    )
    history_df = upsert_history([latest_run])
    assert_matches_definition(history_df, awkward_source, "report_history_upsert")
    assert set() < set(finalized_files) < set(history_df.inputFiles())
    assert set(upsert_history([latest_run]).inputFiles()) == set(
        history_df.inputFiles()
    )


def test_counter_upserts_are_independent_of_load_order(spark, awkward_source, tmp_path):
    in_order_df = counters.tweet_counters_upsert(
        spark, awkward_source, [jan_utc("22"), jan_utc("29")]
    )
    assert_matches_definition(in_order_df, awkward_source, "tweet_counters_upsert")

    table = counters.counters_table(spark, str(tmp_path))
    early_filter, late_filter = time_range_filters("fetched_at", [jan_utc("27 00:00")])
    for load_filter in (late_filter, early_filter, late_filter):
        counters.upsert_fetches(
            table, open_tables(spark, awkward_source).tweets.filter(load_filter)
        )
    assert_matches_definition(table.read(), awkward_source, "tweet_counters_upsert")


def test_integrity_audit_counts_match_quarantined_rows(spark, awkward_source, tmp_path):
    audit_df = source_integrity_audit(spark, awkward_source, str(tmp_path))
    assert_matches_definition(audit_df, awkward_source, "source_integrity_audit")
    quarantine_counts = {}
    for table in FACT_TABLES:
        quarantine_df = spark.read.parquet(str(tmp_path / table))
        assert quarantine_df.columns == [
            *SOURCE_SCHEMAS[table].names,
            "copies",
            "check_name",
        ]
        quarantine_counts.update(
            collect_rows(quarantine_df.groupBy("check_name").sum("copies"))
        )
    assert quarantine_counts == dict(
        collect_rows(audit_df.select("check_name", "bad_rows"))
    )

"""Tests that partition pruning, bucketing and Bloom filters reduce work without changing results."""

import re
import shutil
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F

from terracetalk import ParquetFolder, TimeWindow, open_tables
from terracetalk.jobs.buckets import bucketed_source_copy
from terracetalk.jobs.extract import league_source_extract
from terracetalk.operators import reduction
from terracetalk.operators.reduction import apply_bloom_filter
from terracetalk.plans.metrics import hype_scores, single_pattern_metrics
from terracetalk.plans.reports import all_reports
from terracetalk.schemas import FACT_TABLES, LINKS, SENTIMENTS, TWEETS
from terracetalk.sources.buckets import LAYOUT_FILE
from terracetalk.windows import WEEK
from tests.samples import CUMULATIVE_WINDOW, RUN_TIME, TRAILING_WINDOW
from tests.support import (
    Stopped,
    assert_matches_definition,
    assert_same_rows,
    physical_plan,
    collect_rows,
    read_source_rows,
    sql_settings,
    stopping_before_file,
)


@pytest.fixture(autouse=True)
def as_if_huge(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with sql_settings(spark, settings):
        yield


def write_partitioned_by_day(spark, source, output_dir, partition_column, zone):
    shutil.copytree(source, output_dir, ignore=shutil.ignore_patterns(f"{TWEETS}.*"))
    with sql_settings(spark, {"spark.sql.session.timeZone": zone}):
        tweets_df = (
            open_tables(spark, source)
            .read(TWEETS)
            .withColumn(partition_column, F.to_date("tweet_date"))
        )
        tweets_df.write.partitionBy(partition_column).parquet(
            f"{output_dir}/{TWEETS}.parquet"
        )
    return str(output_dir)


def scanned_days(tables) -> list[int]:
    return sorted(
        int(re.search("=2024-01-(..)", path)[1]) for path in tables.tweets.inputFiles()
    )


def shuffle_keys(frame) -> list[str]:
    keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", physical_plan(frame))
    return [re.sub(r"#\d+L?", "", key) for key in keys]


def test_reports_prune_tweet_day_partitions(spark, awkward_source, tmp_path):
    source_dir = write_partitioned_by_day(
        spark, awkward_source, tmp_path / "copy", "tweet_day", "UTC"
    )
    # Corrupt a partition outside every window so the read fails unless it is pruned.
    (
        tmp_path / f"copy/{TWEETS}.parquet/tweet_day=2024-01-17/part-9.parquet"
    ).write_text("damaged")
    reports_df = all_reports(spark, source_dir, RUN_TIME)
    assert re.search(r"PartitionFilters: \[tweet_day#\d+ IN", physical_plan(reports_df))
    assert_matches_definition(reports_df, awkward_source, "all_reports")

    tables = open_tables(spark, ParquetFolder(source_dir, day_zone="UTC"))
    tables.verify([TWEETS])
    assert scanned_days(tables.during(TRAILING_WINDOW)) == [28, 29]
    assert scanned_days(tables.as_known_at(RUN_TIME).during(TRAILING_WINDOW)) == [
        28,
        29,
    ]
    assert tables.during(
        TimeWindow(RUN_TIME + WEEK, RUN_TIME + 2 * WEEK)
    ).tweets.isEmpty()


@pytest.mark.parametrize(
    ("zone", "days"), [("Etc/GMT-14", [28, 29]), ("Etc/GMT+11", [27, 28])]
)
def test_pruning_non_utc_partitions_keeps_all_matching_rows(
    spark, awkward_source, tmp_path, zone, days
):
    source_dir = write_partitioned_by_day(
        spark, awkward_source, tmp_path / "copy", "dt", zone
    )
    with_zone, without_zone = (
        open_tables(spark, ParquetFolder(source_dir, "dt", tz)) for tz in (zone, None)
    )
    assert scanned_days(with_zone.during(TRAILING_WINDOW)) == days
    for tables in (with_zone, without_zone):
        expected_df = tables.tweets.filter(TRAILING_WINDOW.covers("tweet_date"))
        assert_same_rows(tables.during(TRAILING_WINDOW).tweets, expected_df.drop("dt"))


def test_bucketed_tweets_and_links_join_without_shuffle(
    spark, awkward_source, tmp_path
):
    original_dir = str(tmp_path / "first")
    relocated_dir = tmp_path / "it's moved"
    with pytest.raises(Stopped), stopping_before_file(LAYOUT_FILE):
        bucketed_source_copy(spark, awkward_source, original_dir, buckets=3)
    summary_df = bucketed_source_copy(spark, awkward_source, original_dir, buckets=5)
    assert_matches_definition(summary_df, awkward_source, "bucketed_source_copy")

    tables = open_tables(spark, shutil.copytree(original_dir, relocated_dir))
    for table in FACT_TABLES:
        assert Counter(collect_rows(tables.read(table))) == Counter(
            read_source_rows(awkward_source, table)
        )
    reports_df = all_reports(spark, tables, RUN_TIME)
    baseline_shuffles, bucketed_shuffles = map(
        shuffle_keys, (all_reports(spark, awkward_source, RUN_TIME), reports_df)
    )
    assert (
        baseline_shuffles.count("tweet_id"),
        baseline_shuffles.count("link_id"),
    ) == (3, 2)
    assert (
        bucketed_shuffles.count("tweet_id"),
        bucketed_shuffles.count("link_id"),
    ) == (0, 1)
    assert_matches_definition(reports_df, awkward_source, "all_reports")


def test_table_with_hot_key_is_not_bucketed(spark, medium_source, tmp_path):
    tables = open_tables(spark, medium_source)
    hot_id = tables.during(TRAILING_WINDOW).tweets.first().tweet_id
    skewed_key = F.when(F.col("id") % 3 == 0, hot_id).otherwise(F.col("tweet_id"))
    skewed_tables = tables.replace(
        {LINKS: tables.read(LINKS).withColumn("tweet_id", skewed_key)}
    )
    bucketed_source_copy(spark, skewed_tables, str(tmp_path), buckets=8)
    copied_tables = open_tables(spark, tmp_path)
    assert [copied_tables.store.is_bucketed(table) for table in FACT_TABLES] == [
        True,
        False,
        True,
    ]
    assert_same_rows(
        hype_scores(spark, copied_tables, CUMULATIVE_WINDOW),
        hype_scores(spark, skewed_tables, CUMULATIVE_WINDOW),
    )


def test_bloom_filter_keeps_all_matches_with_few_false_positives_and_no_shuffle(spark):
    edge_keys_df = spark.sql(f"VALUES (NULL), ({-(2**63)}L), ({2**63 - 1}L)")
    build_df, probe_df = (
        spark.range(0, 300_000, step).union(edge_keys_df) for step in (10, 1)
    )
    filtered_df = apply_bloom_filter(probe_df, build_df, "id", build_df.count())
    assert shuffle_keys(filtered_df) == []
    assert build_df.dropna().subtract(filtered_df).isEmpty()
    assert filtered_df.count() - 30_002 < 0.003 * 270_000
    with mock.patch.object(reduction, "MAX_BLOCKS", 2):
        assert (
            apply_bloom_filter(build_df, build_df, "id", 30_003).dropna().count()
            == 30_002
        )
    assert (
        apply_bloom_filter(probe_df, build_df, "id", reduction.MAX_KEYS + 1) is probe_df
    )
    assert apply_bloom_filter(probe_df, build_df.limit(0), "id", 0).isEmpty()


def test_selective_entity_filter_prefilters_links_and_sentiments(spark, medium_source):
    tables = open_tables(spark, medium_source)
    filtered_tables = tables.about(
        tables.entities.filter("entity_type = 'official'")
    ).during(CUMULATIVE_WINDOW)
    matching_link_count = filtered_tables.links.count()
    for table in (LINKS, SENTIMENTS):
        assert shuffle_keys(filtered_tables.read(table)) == []
        assert 0 < filtered_tables.read(table).count() < 1.5 * matching_link_count

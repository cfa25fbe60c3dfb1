"""Test that large tables have bounded partition sizes and avoid unnecessary shuffles."""

import re
from datetime import date
from unittest import mock

import pytest
from pyspark.sql import functions as F

from terracetalk import open_tables
from terracetalk.insights.breakdowns import tag_metrics
from terracetalk.insights.estimates import approx_engagement_quantiles
from terracetalk.insights.trends import (
    daily_rank_movers,
    mention_spikes,
    rolling_week_sentiment,
    weekday_hour_profile,
)
from terracetalk.jobs.backfill import report_backfill
from terracetalk.jobs.buckets import bucketed_source_copy
from terracetalk.jobs.erasure import erase_tweets
from terracetalk.jobs.mirror import sync_mirror
from terracetalk.models.forecast import mention_forecast
from terracetalk.operators import dealing
from terracetalk.operators.mentions import (
    count_mentions,
    get_dated_mentions,
    aggregate_per_tweet,
)
from terracetalk.operators.ordering import with_rank
from terracetalk.plans.requests import requested_metrics
from terracetalk.quality.labels import label_review_sample
from terracetalk.schemas import LINKS, SENTIMENTS, TWEETS
from terracetalk.streaming.mentions import stream_mention_join
from tests.samples import CUMULATIVE_WINDOW, RUN_TIME
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    checkpointed_plans,
    physical_plan,
    read_source_rows,
    sql_settings,
    written_plans,
)


@pytest.fixture(autouse=True)
def as_if_large(spark, awkward_source):
    """Disable auto-broadcast and lower ROWS_PER_TASK so sentiments need more tasks than cores."""
    num_partitions = spark.sparkContext.defaultParallelism + 2
    rows_per_task = len(read_source_rows(awkward_source, SENTIMENTS)) // num_partitions
    with (
        sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        mock.patch.object(dealing, "ROWS_PER_TASK", rows_per_task),
    ):
        yield


def find_sized_shuffle_keys(*plans: str) -> set[str]:
    """Return the keys of shuffles sized by row count (those with an explicit partition count)."""
    keys = re.findall(
        r"hashpartitioning\((.*), \d+\), REPARTITION_BY_NUM", "\n".join(plans)
    )
    return {re.sub(r"#\d+L?", "", key) for key in keys}


def max_partition_rows(df) -> int:
    return max(df.rdd.glom().map(len).collect())


def test_partition_count_scales_with_row_count_unless_key_is_skewed(spark):
    num_partitions = 2 * spark.sparkContext.defaultParallelism
    df = spark.range(100 * num_partitions)
    with mock.patch.object(dealing, "ROWS_PER_TASK", 100):
        assert dealing.estimate_partitions_by_key(df, "id") == num_partitions
        assert (
            dealing.estimate_partitions_by_key(df.union(df), "id") == 2 * num_partitions
        )
        assert (
            dealing.estimate_partitions_by_key(
                df.selectExpr("greatest(id, 100) AS id"), "id"
            )
            is None
        )
        assert dealing.estimate_partitions_by_key(df.limit(100), "id") is None
        assert dealing.estimate_partitions_by_key(df.limit(0), "id") is None


def test_forecast_sizes_mention_and_series_shuffles_by_row_count(spark, awkward_source):
    def run_forecast():
        result = mention_forecast(
            spark, awkward_source, date(2024, 1, 24), date(2024, 1, 30)
        )
        return result.drop("predicted_mentions")

    with checkpointed_plans(spark) as plans:
        repartitioned_df = run_forecast()
    assert find_sized_shuffle_keys(*plans) == {
        "tweet_id",
        "link_id",
        "entity_id, day",
        "entity_id",
    }
    with mock.patch.object(dealing, "ROWS_PER_TASK", 10**6):
        assert_same_rows(repartitioned_df, run_forecast())


def test_large_batch_is_written_without_rebalancing_by_day(
    spark, awkward_source, tmp_path
):
    with written_plans() as plans:
        mentions = stream_mention_join(spark, awkward_source, str(tmp_path))
    assert not any("REBALANCE" in plan for plan in plans.values())
    assert {path.suffixes[-2] for path in tmp_path.rglob("part-*.parquet")} == {".zstd"}
    assert_matches_definition(mentions, awkward_source, "stream_mention_join")


def test_slices_are_replicated_per_window_only_after_shuffle(spark, awkward_source):
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        metrics = requested_metrics(spark, awkward_source)
        assert "hashpartitioning(window_start_utc" not in physical_plan(metrics)
        assert_matches_definition(metrics, awkward_source, "requested_metrics")


def test_backfill_counts_mentions_once_across_passes(spark, awkward_source):
    with written_plans() as plans:
        reports = report_backfill(
            spark, awkward_source, date(2024, 1, 1), date(2024, 1, 31)
        )
    assert sum("tweet_about_entity_id" in plan for plan in plans.values()) == 1
    assert_matches_definition(reports, awkward_source, "report_backfill")


def test_erasure_does_not_shuffle_retained_rows(spark, golden_source, tmp_path):
    mirror, reports, output = (
        str(tmp_path / name) for name in ("mirror", "reports", "erasure")
    )
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        sync_mirror(spark, golden_source, mirror, RUN_TIME)
        with written_plans() as plans:
            erase_tweets(
                spark, spark.range(10, 11).toDF("tweet_id"), mirror, reports, output
            )
    rewrite_plans = [plan for path, plan in plans.items() if path.startswith(mirror)]
    assert rewrite_plans
    assert not any("Exchange hashpartitioning" in plan for plan in rewrite_plans)
    assert {row.tweet_id for row in open_tables(spark, mirror).tweets.collect()} == {
        11,
        12,
        13,
    }


def test_weekday_hour_profile_sizes_shuffles_by_row_count(spark, awkward_source):
    result = weekday_hour_profile(spark, awkward_source)
    assert find_sized_shuffle_keys(physical_plan(result)) == {
        "entity_id, _part",
        "tweet_id",
        "link_id",
        "league, iso_weekday, utc_hour, tweet_id",
    }
    assert_matches_definition(result, awkward_source, "weekday_hour_profile")


def test_aggregate_per_tweet_bounds_partition_size(spark, awkward_source):
    tweets = aggregate_per_tweet(
        get_dated_mentions(open_tables(spark, awkward_source)), "entity_id"
    )
    assert max_partition_rows(tweets) <= dealing.ROWS_PER_TASK < tweets.count()
    assert not any(column.metadata for column in tweets.schema)


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_salted_join_distributes_skewed_key_and_preserves_rows(spark, how):
    # Half the rows share a join key. The lookup has duplicate keys and a different key type.
    skewed_df = spark.range(4000).selectExpr(
        "nullif(if(id < 2000, 7, id % 500), 3) AS key", "id"
    )
    lookup_df = spark.range(800).selectExpr(
        "int(nullif(id % 400, 5)) AS key", "id AS partner"
    )
    with mock.patch.object(dealing, "ROWS_PER_TASK", 200):
        joined_df = dealing.salted_join(skewed_df, lookup_df, 20, ["key"], ["id"], how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    assert max_partition_rows(joined_df) < joined_df.count() / 5


def test_mention_spikes_sizes_shuffles_by_row_count(spark, awkward_source):
    result = mention_spikes(spark, awkward_source)
    keys = {"tweet_id", "link_id", "entity_id, hour_start_utc", "entity_id"}
    assert find_sized_shuffle_keys(physical_plan(result)) == keys
    assert_matches_definition(result, awkward_source, "mention_spikes")


def test_count_mentions_bounds_partition_size(spark, awkward_source):
    mentions = get_dated_mentions(open_tables(spark, awkward_source))
    counts = count_mentions(mentions, "entity_id", "tweet_date")
    assert max_partition_rows(counts) <= dealing.ROWS_PER_TASK < counts.count()
    assert "entity_id" not in find_sized_shuffle_keys(
        physical_plan(count_mentions(mentions, "entity_id"))
    )


def test_tag_metrics_replicates_only_tweet_ids_per_tag(spark, awkward_source):
    metrics = tag_metrics(spark, awkward_source, CUMULATIVE_WINDOW)
    assert "Expand" not in physical_plan(metrics)
    assert find_sized_shuffle_keys(physical_plan(metrics)) == {"tag_text, tweet_id"}
    assert_matches_definition(metrics, awkward_source, "tag_metrics")


def test_label_review_sample_sizes_shuffles_by_row_count(spark, awkward_source):
    result = label_review_sample(spark, awkward_source)
    assert find_sized_shuffle_keys(physical_plan(result)) == {"sentiment_id"}
    with mock.patch.object(dealing, "ROWS_PER_TASK", 10**6):
        assert_same_rows(result, label_review_sample(spark, awkward_source))


def test_daily_rank_aggregation_sizes_shuffles_by_row_count(spark, awkward_source):
    with checkpointed_plans(spark) as plans:
        result = daily_rank_movers(spark, awkward_source)
    assert find_sized_shuffle_keys(*plans) == {
        "entity_id, _part",
        "tweet_id",
        "link_id",
        "entity_id, window_end_utc",
        "entity_id",
    }
    assert_matches_definition(result, awkward_source, "daily_rank_movers")


def test_daily_rank_comparison_sizes_shuffles_by_row_count(spark, awkward_source):
    keys = {"league, window_end_utc, _score, _part", "league, entity_id"}
    assert (
        find_sized_shuffle_keys(physical_plan(daily_rank_movers(spark, awkward_source)))
        == keys
    )


def test_with_rank_distributes_ties_across_partitions(spark):
    df = spark.range(2000).selectExpr(
        "id", "id % 2 AS league", "greatest(id, 1800) AS score"
    )
    with mock.patch.object(dealing, "ROWS_PER_TASK", 100):
        ranked_df = with_rank(df, ["league"], F.col("score"), "place", tasks=20)
    rank_expr = "bigint(rank() OVER (PARTITION BY league ORDER BY score DESC)) AS place"
    assert_same_rows(ranked_df, df.selectExpr("*", rank_expr))
    assert max_partition_rows(ranked_df) < 400


def test_approx_quantiles_sizes_shuffles_by_row_count(spark, awkward_source):
    result = approx_engagement_quantiles(spark, awkward_source)
    assert find_sized_shuffle_keys(physical_plan(result)) == {"tweet_id"}
    with mock.patch.object(dealing, "ROWS_PER_TASK", 10**6):
        assert_same_rows(result, approx_engagement_quantiles(spark, awkward_source))


def test_average_links_per_bucket_is_within_task_row_limit(
    spark, awkward_source, tmp_path
):
    bucketed_source_copy(spark, awkward_source, str(tmp_path))
    num_buckets = open_tables(spark, tmp_path).store.tables[LINKS].buckets
    assert (
        len(read_source_rows(awkward_source, LINKS)) / num_buckets
        <= dealing.ROWS_PER_TASK
    )

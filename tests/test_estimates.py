"""Test that sketches and samples stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from terracetalk import open_tables
from terracetalk.insights import estimates
from terracetalk.quality.labels import label_review_sample
from terracetalk.schemas import SENTIMENTS
from tests.support import assert_same_rows, collect_rows, run_sql


@pytest.fixture(params=["awkward", "large"])
def source(request, awkward_source, data_dir):
    return awkward_source if request.param == "awkward" else str(data_dir / "sf0.1")


def test_weekly_reach(spark, source):
    exact_sql = """
        SELECT team_name, date_trunc('week', posted)::DATE, count(DISTINCT posted::DATE),
            count(DISTINCT tweet_id)
        FROM tweet_about_entities
        JOIN {{tweet_rows}} t ON t.id = tweet_id
        JOIN {{described_entities}} e ON e.id = entity_id
        WHERE ingestion_active AND team_name IS NOT NULL AND posted IS NOT NULL
        GROUP BY ALL
    """
    actual = sorted(collect_rows(estimates.approx_weekly_reach(spark, source)))
    for (*week, estimate), (*exact_week, exact_count) in zip(
        actual, sorted(collect_rows(run_sql(source, exact_sql))), strict=True
    ):
        assert week == exact_week
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_engagement_quantiles(spark, source):
    exact_sql = """
        SELECT entity_id, list(peak ORDER BY peak) FROM (
            SELECT entity_id, max(engagement) AS peak
            FROM tweet_about_entities JOIN {{tweet_rows}} t ON t.id = tweet_id
            WHERE entity_id IS NOT NULL GROUP BY entity_id, tweet_id
        ) GROUP BY entity_id
    """
    engagements = dict(collect_rows(run_sql(source, exact_sql)))
    actual = collect_rows(estimates.approx_engagement_quantiles(spark, source))
    assert len(actual) == len(engagements)
    for entity_id, count, *quantiles, max_engagement in actual:
        values = engagements[entity_id]
        assert (count, max_engagement, quantiles) == (
            len(values),
            values[-1],
            sorted(quantiles),
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_trending_entities(spark, source):
    exact_sql = """
        SELECT timezone('UTC', linked_at)::DATE AS day, entity_id, count(*),
            (sum(count(*)) OVER (PARTITION BY day))::BIGINT
        FROM tweet_about_entities WHERE entity_id IS NOT NULL GROUP BY day, entity_id
    """
    rows = collect_rows(estimates.approx_trending_entities(spark, source))
    actual = {(day, entity_id): counts for day, entity_id, *counts in rows}
    assert len(actual) == len(rows)
    for day, entity_id, link_count, daily_total in collect_rows(
        run_sql(source, exact_sql)
    ):
        if (day, entity_id) in actual:
            estimate, total = actual.pop((day, entity_id))
            assert total == daily_total
            assert abs(estimate - link_count) <= 0.005 * daily_total <= link_count
        else:
            assert link_count <= 0.01 * daily_total
    assert not actual


def test_label_sample_is_stratified_unbiased_and_deterministic(spark, medium_source):
    strata_sql = """
        SELECT timezone('UTC', scored_at)::DATE,
            if(sentiment IN ('positive', 'negative', 'neutral'), sentiment, 'other'),
            list(DISTINCT id ORDER BY id)
        FROM twitter_sentiments GROUP BY ALL
    """
    strata = {
        (day, label): ids
        for day, label, ids in collect_rows(run_sql(medium_source, strata_sql))
    }
    sample_df = label_review_sample(spark, medium_source)
    sampled_ids, in_lower_half = defaultdict(set), []
    for sentiment_id, _, day, label, _, stratum_size, weight in collect_rows(sample_df):
        ids = strata[day, label]
        assert (stratum_size, weight) == (len(ids), len(ids) / min(len(ids), 50))
        sampled_ids[day, label].add(sentiment_id)
        if stratum_size > 100:
            in_lower_half.append(ids.index(sentiment_id) < stratum_size / 2)
    assert all(
        len(sampled_ids[stratum]) == min(len(ids), 50)
        for stratum, ids in strata.items()
    )
    assert sum(in_lower_half) / len(in_lower_half) == pytest.approx(0.5, abs=0.04)

    tables = open_tables(spark, medium_source)
    duplicated_df = tables.sentiments.union(tables.sentiments).repartition(5)
    assert_same_rows(
        label_review_sample(spark, tables.replace({SENTIMENTS: duplicated_df})),
        sample_df,
    )

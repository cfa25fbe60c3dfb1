"""Evaluate models on held-out data and check for data leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from terracetalk import open_tables
from terracetalk.models.buzz import unusual_buzz_detection
from terracetalk.models.campaigns import partner_campaign_detection
from terracetalk.models.engagement import engagement_drivers
from terracetalk.models.forecast import mention_forecast
from terracetalk.models.label_flips import label_flip_model
from terracetalk.models.segments import FEATURES, entity_segments
from terracetalk.models.team_inference import infer_player_team
from terracetalk.models.virality import viral_tweet_model
from terracetalk.schemas import ENTITIES, LINKS, SENTIMENTS, SOURCE_SCHEMAS, TWEETS
from tests.samples import TRAINING_END, jan_utc, entity, links_of
from tests.support import assert_same_rows, collect_rows, run_sql, read_source_rows


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_virality_model_meets_auc_threshold_without_leakage(spark, medium_source):
    scored_df = viral_tweet_model(spark, medium_source, TRAINING_END)
    labels_sql = """
        SELECT id AS tweet_id, max(engagement) >= 1000 AS is_viral
        FROM {{tweet_rows}} GROUP BY id HAVING min(posted) >= '2024-01-22'
    """
    assert_same_rows(
        scored_df.drop("viral_probability"), run_sql(medium_source, labels_sql)
    )
    scored_pdf = scored_df.toPandas()
    assert scored_pdf.viral_probability.between(0, 1).all()
    assert area_under_curve(scored_pdf.is_viral, scored_pdf.viral_probability) >= 0.75

    tables = open_tables(spark, medium_source)
    likes = F.when(F.col("is_viral").isNull(), F.col("like_count")).otherwise(5000)
    modified_df = tables.tweets.join(scored_df, "tweet_id", "left").withColumn(
        "like_count", likes
    )
    rescored_df = viral_tweet_model(
        spark, tables.replace({TWEETS: modified_df}), TRAINING_END
    )
    assert_same_rows(rescored_df.drop("is_viral"), scored_df.drop("is_viral"))


def test_label_flip_model_meets_auc_threshold(spark, medium_source):
    scored_df = label_flip_model(spark, medium_source, TRAINING_END)
    labels_sql = """
        WITH labels AS {{ordered_labels}}
        SELECT link_id, a.label AS first_label,
            CASE WHEN z.from_first > 1 THEN a.label <> z.label END AS flipped
        FROM labels a JOIN labels z USING (link_id)
        WHERE a.from_first = 1 AND z.from_last = 1 AND a.scored_at >= '2024-01-22 00:00:00+00'
    """
    assert_same_rows(
        scored_df.drop("flip_probability"), run_sql(medium_source, labels_sql)
    )
    scored_pdf = scored_df.toPandas()
    assert scored_pdf.flip_probability.between(0, 1).all()
    labelled_pdf = scored_pdf.dropna()
    assert (
        area_under_curve(
            labelled_pdf.flipped.astype(bool), labelled_pdf.flip_probability
        )
        >= 0.7
    )


def test_entity_segments_form_compact_clusters(spark, medium_source):
    segments_df = entity_segments(spark, medium_source)
    features_sql = """
        SELECT entity_id, ln(count(DISTINCT sentiment_id)) AS log_mentions,
            count(DISTINCT positive_id) / count(DISTINCT sentiment_id) AS positive_share,
            count(DISTINCT negative_id) / count(DISTINCT sentiment_id) AS negative_share,
            ln(1 + greatest(avg(engagement), 0)) AS log_engagement
        FROM {{mention_rows}} WHERE entity_id IN (SELECT id FROM entities)
        GROUP BY entity_id HAVING count(DISTINCT sentiment_id) >= 10
    """
    assert_same_rows(segments_df.drop("segment"), run_sql(medium_source, features_sql))
    pdf = segments_df.toPandas()
    features = pdf[list(FEATURES)].to_numpy()
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.segment) == set(range(5))
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(pdf)), pdf.segment].sum()
        <= 0.55 * (features**2).sum()
    )


def test_infers_held_out_teams_without_tag_leakage(spark, medium_source):
    scored_df = infer_player_team(spark, medium_source)
    targets_sql = """
        SELECT e.id AS entity_id, team_name AS tag_team, count(DISTINCT tweet_id) AS tweet_count
        FROM {{described_entities}} e LEFT JOIN tweet_about_entities l ON l.entity_id = e.id
        WHERE entity_type IS DISTINCT FROM 'team' AND (team_name IS NULL OR e.id % 5 = 0)
        GROUP BY e.id, team_name
    """
    assert_same_rows(
        scored_df.drop("predicted_team"), run_sql(medium_source, targets_sql)
    )
    eval_pdf = scored_df.where("tag_team IS NOT NULL AND tweet_count >= 10").toPandas()
    assert (eval_pdf.predicted_team == eval_pdf.tag_team).mean() >= 0.75

    tables = open_tables(spark, medium_source)
    masked_tags = F.when(F.col("entity_id") % 5 != 0, F.col("tags"))
    masked = tables.replace({ENTITIES: tables.entities.withColumn("tags", masked_tags)})
    assert_same_rows(
        infer_player_team(spark, masked).drop("tag_team"), scored_df.drop("tag_team")
    )


def test_forecast_trains_on_full_history(spark, make_source):
    """Games tripled mentions in autumn, and there are no more games until the forecast day."""
    days = [
        jan_utc("24 12:00") - timedelta(days=days_ago) for days_ago in range(1, 120)
    ]
    game_days = days[70::5]
    timestamps = [day for day in days for _ in range(30 if day in game_days else 10)]
    source = make_source(
        entities=[entity(1)],
        vw_tweets=[(i, ts, 0, 0, 0, ts) for i, ts in enumerate(timestamps)],
        tweet_about_entities=links_of([[1]] * len(timestamps)),
        twitter_sentiments=[(i, i, None, 1.0, ts) for i, ts in enumerate(timestamps)],
        watchlists=[
            (i, 1, day) for i, day in enumerate([*game_days, jan_utc("24 12:00")])
        ],
    )
    (row,) = mention_forecast(
        spark, source, date(2024, 1, 24), date(2024, 1, 24)
    ).collect()
    assert row.predicted_mentions > 20


def test_engagement_effects_are_null_for_collinear_or_constant_features(
    spark, make_source
):
    now = jan_utc("10 12:00")
    links = links_of([[1], [1, 2]] * 30)
    polarities = ["positive", "negative"]
    labels = [
        (link, link, polarities[tweet % 2], 1.0, now) for link, tweet, *_ in links
    ]
    tweets = [(tweet, now, tweet, 0, 0, now) for tweet in range(60)]
    source = make_source(
        vw_tweets=tweets, tweet_about_entities=links, twitter_sentiments=labels
    )
    collinear, constant = sorted(collect_rows(engagement_drivers(spark, source)))
    assert (collinear, constant) == (
        (1, 60, None, None, None),
        (2, 30, None, None, None),
    )


def test_flags_synthetic_campaigns_with_few_false_positives(
    spark, medium_source, make_source
):
    tables = {table: read_source_rows(medium_source, table) for table in SOURCE_SCHEMAS}
    popular_entities_sql = """
        SELECT entity_id FROM tweet_about_entities JOIN entities e ON e.id = entity_id
        WHERE ingestion_active GROUP BY entity_id
        ORDER BY count(*) DESC, entity_id LIMIT 2 OFFSET 10
    """
    (smeared,), (boosted,) = collect_rows(run_sql(medium_source, popular_entities_sql))
    unseen = -1
    tables[ENTITIES].append(entity(unseen))
    # Inject three synthetic campaigns: one with negative sentiment and two with inflated likes.
    campaigns = [
        (smeared, "negative", 20),
        (boosted, "neutral", 9000),
        (unseen, "positive", 9000),
    ]
    for row_id in range(-600, 0):
        ts = jan_utc("11 12:00") + timedelta(seconds=row_id)
        entity_id, label, likes = campaigns[row_id % 3]
        tables[TWEETS].append((row_id, ts, 0, likes, 0, ts))
        tables[LINKS].append((row_id, row_id, entity_id, ts))
        tables[SENTIMENTS].append((row_id, row_id, label, 0.9, ts))

    daily_rows = unusual_buzz_detection(spark, make_source(**tables)).collect()
    flagged = {
        (row.entity_id, row.day): row.reason for row in daily_rows if row.flagged
    }
    assert flagged[smeared, date(2024, 1, 11)] == "negative_wave"
    assert flagged[boosted, date(2024, 1, 11)] == "inflated_engagement"
    assert (unseen, date(2024, 1, 11)) in flagged
    assert len(flagged) <= 0.03 * sum(row.tweet_count >= 10 for row in daily_rows)


def test_detects_partner_feed_campaigns_for_held_out_entities(spark, data_dir):
    pdf = partner_campaign_detection(spark, data_dir / "sf0.1").toPandas()
    assert (
        pdf.probability.between(0, 1).all()
        and not pdf.duplicated(["entity_id", "day"]).any()
    )
    eval_pdf = pdf[pdf.held_out].dropna()
    assert (
        area_under_curve(eval_pdf.manipulated.astype(bool), eval_pdf.probability) > 0.85
    )

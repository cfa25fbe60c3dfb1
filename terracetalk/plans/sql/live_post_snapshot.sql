SELECT * EXCLUDE (geo_state, geo_city, demo_generated_at, position),
    0 AS mentions_count, 0 AS posts_count, 0::BIGINT AS engagement_total,
    0::DOUBLE AS avg_sentiment, demo_generated_at, position
FROM {{pre_game_snapshot}}

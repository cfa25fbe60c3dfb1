WITH mentions AS {{mention_rows}},
cutoffs (cutoff) AS (
    FROM generate_series(
        TIMESTAMP '2024-01-01 09:00:00', TIMESTAMP '2024-01-31 09:00:00', INTERVAL 1 DAY)
)
SELECT report, window_start_utc, window_end_utc, entity_id, team_name, total_mentions, tweet_count,
    total_engagement, sentiment_score, interest_rate, hype_score
FROM {{cutoff_reports}}

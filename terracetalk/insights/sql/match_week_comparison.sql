WITH weeks AS (
    SELECT team_name,
        timezone('UTC', time_bucket(INTERVAL 7 DAY, posted, TIMESTAMP '2024-01-19 19:30:00'))
            AS week_start_utc,
        count(DISTINCT sentiment_id) AS total_mentions, count(DISTINCT tweet_id) AS tweet_count,
        (count(DISTINCT positive_id) - count(DISTINCT negative_id)) / count(DISTINCT sentiment_id)
            AS net_sentiment
    FROM {{mention_rows}} JOIN {{described_entities}} e ON e.id = entity_id
    WHERE ingestion_active AND team_name IS NOT NULL AND posted IS NOT NULL
    GROUP BY ALL
)
SELECT w.*, coalesce(p.total_mentions, 0) AS previous_mentions,
    (w.total_mentions - p.total_mentions) / p.total_mentions AS growth,
    (sum(w.total_mentions) OVER (PARTITION BY w.team_name ORDER BY w.week_start_utc))::BIGINT
        AS running_mentions
FROM weeks w
LEFT JOIN weeks p
    ON p.team_name = w.team_name AND p.week_start_utc = w.week_start_utc - INTERVAL 168 HOUR

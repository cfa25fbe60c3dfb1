SELECT entity_id, timezone('UTC', date_trunc('hour', posted)) AS hour_start_utc,
    count(DISTINCT sentiment_id) AS total_mentions,
    count(DISTINCT positive_id) AS positive_mentions,
    count(DISTINCT negative_id) AS negative_mentions,
    count(DISTINCT neutral_id) AS neutral_mentions,
    max(engagement) AS peak_engagement
FROM {{mention_rows}}
WHERE entity_id IS NOT NULL AND posted IS NOT NULL
GROUP BY ALL

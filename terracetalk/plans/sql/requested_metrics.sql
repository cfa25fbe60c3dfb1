WITH mentions AS {{mention_rows}},
windows AS {{request_windows}},
patterns AS MATERIALIZED (
    SELECT * FROM (SELECT request_id, unnest(patterns) AS pattern FROM report_requests)
    WHERE (length(pattern) - length(rtrim(pattern, '\'))) % 2 = 0
),
selected AS (
    SELECT DISTINCT request_id, team_name, id AS entity_id, name AS entity_name, entity_type
    FROM {{described_entities}}
    JOIN patterns ON tags LIKE pattern ESCAPE '\'
    WHERE ingestion_active
)
SELECT selected.*, total_mentions, positive_mentions, negative_mentions, neutral_mentions,
    avg_confidence, total_retweets, total_likes, total_replies, tweet_count
FROM selected
JOIN windows USING (request_id)
JOIN {{window_scores}} USING (window_start, window_end, entity_id)

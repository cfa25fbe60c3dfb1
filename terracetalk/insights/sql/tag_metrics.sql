WITH tagged AS (
    SELECT DISTINCT id AS entity_id, tag_text
    FROM {{entity_tags}}
    WHERE ingestion_active AND kind <> 'NULL'
)
SELECT tag_text, count(DISTINCT entity_id) AS entity_count,
    count(DISTINCT sentiment_id) AS total_mentions,
    count(DISTINCT positive_id) AS positive_mentions,
    count(DISTINCT negative_id) AS negative_mentions,
    count(DISTINCT tweet_id) AS tweet_count,
    sum(engagement)::BIGINT AS total_engagement
FROM tagged JOIN {{cumulative_mention_rows}} USING (entity_id)
GROUP BY tag_text

SELECT name_key, min(e.id) AS canonical_id, count(DISTINCT e.id) AS entity_count,
    count(DISTINCT entity_id) AS mentioned_entities,
    count(DISTINCT sentiment_id) AS total_mentions,
    count(DISTINCT positive_id) AS positive_mentions,
    count(DISTINCT negative_id) AS negative_mentions,
    count(DISTINCT tweet_id) AS tweet_count
FROM {{described_entities}} e
LEFT JOIN {{cumulative_mention_rows}} ON entity_id = e.id
WHERE name_key <> ''
GROUP BY name_key
HAVING entity_count > 1

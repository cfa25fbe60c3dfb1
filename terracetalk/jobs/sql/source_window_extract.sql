WITH tweets AS (
    SELECT id FROM {{tweet_rows}}
    WHERE posted >= TIMESTAMP '2024-01-19 19:30:00' AND posted < TIMESTAMP '2024-01-29 09:00:00'
),
links AS (SELECT * FROM tweet_about_entities WHERE tweet_id IN (SELECT id FROM tweets))
SELECT 'vw_tweets' AS relation, count(*) AS row_count, count(DISTINCT id) AS id_count,
    min(id) AS min_id, max(id) AS max_id
FROM tweets
UNION ALL
SELECT 'tweet_about_entities', count(*), count(DISTINCT id), min(id), max(id) FROM links
UNION ALL
SELECT 'twitter_sentiments', count(*), count(DISTINCT id), min(id), max(id)
FROM twitter_sentiments WHERE tweet_about_entity_id IN (SELECT id FROM links)
UNION ALL
SELECT 'entities', count(*), count(DISTINCT id), min(id), max(id)
FROM entities WHERE id IN (SELECT entity_id FROM links)

WITH members AS (SELECT entity_id AS id FROM {{league_entities}} WHERE league = 'bundesliga'),
links AS (SELECT * FROM tweet_about_entities WHERE entity_id IN (SELECT id FROM members))
SELECT 'entities' AS relation, count(*) AS row_count, count(DISTINCT id) AS id_count,
    min(id) AS min_id, max(id) AS max_id
FROM members
UNION ALL
SELECT 'tweet_about_entities', count(*), count(DISTINCT id), min(id), max(id) FROM links
UNION ALL
SELECT 'twitter_sentiments', count(*), count(DISTINCT id), min(id), max(id)
FROM twitter_sentiments WHERE tweet_about_entity_id IN (SELECT id FROM links)
UNION ALL
SELECT 'vw_tweets', count(*), count(DISTINCT id), min(id), max(id)
FROM vw_tweets WHERE id IN (SELECT tweet_id FROM links)

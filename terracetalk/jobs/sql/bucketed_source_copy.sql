SELECT 'entities' AS relation, count(*) AS row_count, count(DISTINCT id) AS id_count,
    min(id) AS min_id, max(id) AS max_id
FROM entities
UNION ALL
SELECT 'vw_tweets', count(*), count(DISTINCT id), min(id), max(id) FROM vw_tweets
UNION ALL
SELECT 'tweet_about_entities', count(*), count(DISTINCT id), min(id), max(id)
FROM tweet_about_entities
UNION ALL
SELECT 'twitter_sentiments', count(*), count(DISTINCT id), min(id), max(id) FROM twitter_sentiments

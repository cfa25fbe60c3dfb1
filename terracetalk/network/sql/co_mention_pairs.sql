WITH appearances AS (
    SELECT *, count(*) OVER (PARTITION BY entity_id) AS tweets
    FROM (
        SELECT DISTINCT tweet_id, entity_id
        FROM tweet_about_entities
        WHERE tweet_id IS NOT NULL AND entity_id IN (SELECT id FROM entities)
    )
)
SELECT a.entity_id AS entity_a, b.entity_id AS entity_b, count(*) AS shared_tweets,
    a.tweets AS tweets_a, b.tweets AS tweets_b,
    count(*) / (a.tweets + b.tweets - count(*)) AS jaccard
FROM appearances a JOIN appearances b ON a.tweet_id = b.tweet_id AND a.entity_id < b.entity_id
GROUP BY a.entity_id, b.entity_id, a.tweets, b.tweets
HAVING shared_tweets >= 2

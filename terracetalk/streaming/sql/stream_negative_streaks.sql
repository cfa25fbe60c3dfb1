WITH labels AS (
    SELECT entity_id, s.id, scored_at, sentiment,
        count(*) FILTER (sentiment IS DISTINCT FROM 'negative')
            OVER (PARTITION BY entity_id ORDER BY scored_at, s.id) AS breaks
    FROM (SELECT DISTINCT * FROM twitter_sentiments) s
    JOIN tweet_about_entities l ON l.id = s.tweet_about_entity_id
    WHERE entity_id IS NOT NULL
)
SELECT entity_id, first(id ORDER BY scored_at, id) AS first_sentiment_id,
    min(scored_at) AS started_at, max(scored_at) AS ended_at, count(*) AS streak_length
FROM labels
WHERE sentiment = 'negative'
GROUP BY entity_id, breaks
HAVING streak_length >= 5

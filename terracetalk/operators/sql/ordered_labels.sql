-- Each link's distinct sentiments, numbered from the first and from the last.
SELECT tweet_about_entity_id AS link_id, scored_at, confidence,
    if(sentiment IN ('positive', 'negative', 'neutral'), sentiment, 'other') AS label,
    row_number() OVER (PARTITION BY link_id ORDER BY scored_at, id) AS from_first,
    row_number() OVER (PARTITION BY link_id ORDER BY scored_at DESC, id DESC) AS from_last
FROM (SELECT DISTINCT * FROM twitter_sentiments)
WHERE tweet_about_entity_id IS NOT NULL

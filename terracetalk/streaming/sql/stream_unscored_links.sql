SELECT id AS link_id, tweet_id, entity_id, linked_at, linked_at + INTERVAL 1 HOUR AS deadline_utc
FROM tweet_about_entities l
ANTI JOIN twitter_sentiments s ON s.tweet_about_entity_id = l.id
    AND scored_at BETWEEN linked_at - INTERVAL 1 HOUR AND linked_at + INTERVAL 1 HOUR

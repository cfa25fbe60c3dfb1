SELECT sentiment_id, link_id, tweet_id, entity_id, tweet_date, fetched_at, sentiment, confidence,
    retweet_count, like_count, reply_count
FROM {{mention_rows}}
WHERE fetched_at BETWEEN linked_at - INTERVAL 24 HOUR AND linked_at + INTERVAL 24 HOUR
    AND scored_at BETWEEN linked_at - INTERVAL 24 HOUR AND linked_at + INTERVAL 24 HOUR

SELECT sentiment_id, link_id, tweet_id, entity_id, entity_type, tweet_date,
    posted::DATE AS tweet_day, sentiment, confidence, retweet_count, like_count, reply_count
FROM {{mention_rows}} JOIN entities e ON e.id = entity_id

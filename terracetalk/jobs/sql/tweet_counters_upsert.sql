SELECT id AS tweet_id, tweet_date, retweet_count, like_count, reply_count, fetched_at,
    min(fetched_at) OVER (PARTITION BY id) AS first_fetched_at
FROM vw_tweets
QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, like_count DESC NULLS LAST,
    retweet_count DESC NULLS LAST, reply_count DESC NULLS LAST, tweet_date DESC NULLS LAST)

SELECT DISTINCT id AS tweet_id, tweet_date, retweet_count, like_count, reply_count, fetched_at,
    next_cutoff AS window_end_utc,
    CASE WHEN tweet_date IS NULL THEN 'undated'
        WHEN retweet_count < 0 OR like_count < 0 OR reply_count < 0 THEN 'negative_count'
        WHEN fetched_at >= next_cutoff THEN 'late'
        ELSE 'on_time' END AS status
FROM {{tweet_rows}}

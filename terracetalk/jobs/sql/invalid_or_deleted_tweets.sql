SELECT id AS tweet_id FROM vw_tweets WHERE retweet_count < 0 OR like_count < 0 OR reply_count < 0
UNION
SELECT tweet_id FROM tweet_about_entities l ANTI JOIN vw_tweets t ON t.id = l.tweet_id
WHERE tweet_id IS NOT NULL

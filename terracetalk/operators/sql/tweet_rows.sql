-- Tweet rows with their engagement, and their date as a UTC wall clock time.
SELECT *,
    timezone('UTC', tweet_date) AS posted,
    coalesce(retweet_count, 0) + coalesce(like_count, 0) + coalesce(reply_count, 0) AS engagement,
    timezone('UTC', date_trunc('day', posted - INTERVAL 9 HOUR) + INTERVAL 33 HOUR) AS next_cutoff
FROM vw_tweets

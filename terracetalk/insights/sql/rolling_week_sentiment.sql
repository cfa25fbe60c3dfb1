WITH days AS {{incremental_daily_rollup}},
ends AS (SELECT DISTINCT entity_id, tweet_day + unnest(range(7))::INT AS end_day FROM days)
SELECT e.entity_id, end_day,
    sum(if(tweet_day = end_day, total_mentions, 0))::BIGINT AS day_mentions,
    sum(total_mentions)::BIGINT AS week_mentions, count(*) AS active_days,
    sum(positive_mentions - negative_mentions) / sum(total_mentions) AS week_sentiment
FROM ends e
JOIN days d ON d.entity_id = e.entity_id AND tweet_day BETWEEN end_day - 6 AND end_day
GROUP BY ALL

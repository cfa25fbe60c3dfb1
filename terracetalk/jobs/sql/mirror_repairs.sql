-- The mirror was synced from earlier_tweets, earlier_links and earlier_sentiments.
WITH signed (relation, sign, dated, arrived, cells) AS (
    SELECT 'vw_tweets', 1, tweet_date, fetched_at, t::TEXT FROM vw_tweets t
    UNION ALL SELECT 'vw_tweets', -1, tweet_date, fetched_at, t::TEXT FROM earlier_tweets t
    UNION ALL
    SELECT 'tweet_about_entities', 1, linked_at, linked_at, l::TEXT FROM tweet_about_entities l
    UNION ALL SELECT 'tweet_about_entities', -1, linked_at, linked_at, l::TEXT FROM earlier_links l
    UNION ALL
    SELECT 'twitter_sentiments', 1, scored_at, scored_at, s::TEXT FROM twitter_sentiments s
    UNION ALL
    SELECT 'twitter_sentiments', -1, scored_at, scored_at, s::TEXT FROM earlier_sentiments s
),
balances AS (
    SELECT relation, timezone('UTC', dated)::DATE AS row_day, cells,
        count_if(sign > 0) AS copies, sum(sign) AS gained
    FROM signed
    WHERE timezone('UTC', arrived) < TIMESTAMP '2024-01-29 09:00:00'
    GROUP BY ALL
)
SELECT relation, row_day, sum(copies)::BIGINT AS row_count,
    sum(greatest(gained, 0))::BIGINT AS restored_rows,
    sum(greatest(-gained, 0))::BIGINT AS withdrawn_rows
FROM balances
GROUP BY relation, row_day
HAVING bool_or(gained != 0)

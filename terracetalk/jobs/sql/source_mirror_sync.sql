WITH marks (mark) AS (
    FROM generate_series(
        TIMESTAMP '2024-01-27 09:00:00', TIMESTAMP '2024-01-29 09:00:00', INTERVAL 1 DAY)
),
source_rows (relation, id, dated, arrived) AS (
    SELECT 'entities', id, NULL, NULL FROM entities
    UNION ALL SELECT 'vw_tweets', id, tweet_date, fetched_at FROM vw_tweets
    UNION ALL SELECT 'tweet_about_entities', id, linked_at, linked_at FROM tweet_about_entities
    UNION ALL SELECT 'twitter_sentiments', id, scored_at, scored_at FROM twitter_sentiments
),
days AS (
    SELECT mark, relation, timezone('UTC', dated)::DATE AS row_day,
        count(*) AS row_count, count(DISTINCT id) AS id_count, max(id) AS max_id
    FROM source_rows JOIN marks ON relation = 'entities' OR timezone('UTC', arrived) < mark
    GROUP BY ALL
)
SELECT timezone('UTC', mark) AS mark_utc, relation, row_day, row_count,
    row_count - lag(row_count, 1, 0) OVER (PARTITION BY relation, row_day ORDER BY mark)
        AS added_rows,
    id_count, max_id
FROM days

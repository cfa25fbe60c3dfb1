WITH waits AS (
    SELECT timezone('UTC', linked_at)::DATE AS link_day, count(DISTINCT s.id) AS scorings,
        greatest(epoch_us(min(scored_at)) - epoch_us(linked_at), 0) // 1000000 AS wait
    FROM tweet_about_entities l
    LEFT JOIN twitter_sentiments s ON s.tweet_about_entity_id = l.id
    GROUP BY l.id, linked_at
),
days AS (
    SELECT link_day, count(*) AS links, count(*) FILTER (scorings > 0) AS scored_links,
        count(*) FILTER (scorings > 1) AS rescored_links,
        list(wait ORDER BY wait) FILTER (scorings > 0) AS sorted_waits
    FROM waits GROUP BY link_day
)
SELECT * EXCLUDE (sorted_waits), scored_links / links AS coverage,
    sorted_waits[(scored_links + 1) // 2] AS median_wait_s,
    sorted_waits[(95 * scored_links + 99) // 100] AS p95_wait_s
FROM days

WITH gaps AS (
    SELECT *,
        linked_at > lag(linked_at) OVER (PARTITION BY entity_id ORDER BY linked_at)
            + INTERVAL 30 MINUTE AS opens
    FROM tweet_about_entities
    WHERE entity_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY entity_id ORDER BY linked_at) AS session
    FROM gaps
)
SELECT entity_id, min(linked_at) AS session_start, max(linked_at) AS session_end,
    count(*) AS links, count(DISTINCT tweet_id) AS tweet_count
FROM numbered
GROUP BY entity_id, session
HAVING links >= 5

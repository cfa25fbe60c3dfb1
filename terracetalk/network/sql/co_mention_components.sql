WITH RECURSIVE ties AS MATERIALIZED (
    SELECT unnest([entity_a, entity_b]) AS entity_id, unnest([entity_b, entity_a]) AS partner
    FROM {{co_mention_pairs}}
    WHERE 20 * shared_tweets >= tweets_a + tweets_b - shared_tweets
),
reached (entity_id, origin) AS (
    SELECT id, id FROM entities
    UNION
    SELECT partner, origin FROM reached JOIN ties USING (entity_id) WHERE origin < partner
)
SELECT entity_id, min(origin) AS component_id,
    count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached GROUP BY entity_id

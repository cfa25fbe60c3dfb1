WITH tweets AS (
    SELECT entity_id, count(*) AS row_count, sum(engagement) AS reported, max(engagement) AS once
    FROM {{cumulative_mention_rows}}
    WHERE entity_id IS NOT NULL
    GROUP BY entity_id, tweet_id
)
SELECT entity_id, sum(row_count)::BIGINT AS mention_rows, count(*) AS tweet_count,
    sum(reported)::BIGINT AS reported_engagement, sum(once)::BIGINT AS once_engagement,
    reported_engagement - once_engagement AS overcount
FROM tweets GROUP BY entity_id

WITH judged AS (
    SELECT report, total_mentions,
        unnest(['interest_volume', 'hype_volume', 'engagement', 'hype_range']) AS limit_name,
        unnest([total_mentions > 1000, total_mentions > 500, avg_engagement_per_tweet > 1000,
            hype_score NOT BETWEEN 0 AND 100]) AS beyond
    FROM {{all_reports}}
)
SELECT report, limit_name, count(*) AS row_count, count(*) FILTER (beyond) AS rows_beyond,
    sum(if(beyond, total_mentions, 0)) / sum(total_mentions) AS mention_share
FROM judged
GROUP BY report, limit_name

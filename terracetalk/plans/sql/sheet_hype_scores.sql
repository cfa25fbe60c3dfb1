WITH looked_up AS (
    SELECT row_id, entity_id, trunc(s.total_mentions) AS total,
        coalesce(recent_mentions, 0) AS recent_mentions, coalesce(sentiment_trend, 0) AS trend
    FROM {{sheet_numbers}} s
    LEFT JOIN {{cumulative_scores}} USING (entity_id)
)
SELECT row_id, entity_id, recent_mentions,
    if(entity_id IS NULL, 0, printf('%.2f', if(total > 0, recent_mentions / total * 50, 0)
        + (trend + 1) / 2 * 30 + least(total / 500, 1) * 20)::DOUBLE + 0) AS hype_score
FROM looked_up

WITH ranked AS (
    SELECT league, next_cutoff AS window_end_utc, entity_id,
        count(DISTINCT sentiment_id) AS total_mentions,
        rank() OVER (PARTITION BY league, next_cutoff ORDER BY total_mentions DESC) AS day_rank
    FROM {{mention_rows}} JOIN {{league_entities}} USING (entity_id)
    WHERE posted IS NOT NULL
    GROUP BY league, next_cutoff, entity_id
)
SELECT r.*, p.day_rank AS previous_rank, p.day_rank - r.day_rank AS rank_gain
FROM ranked r
LEFT JOIN ranked p ON p.league = r.league AND p.entity_id = r.entity_id
    AND p.window_end_utc = r.window_end_utc - INTERVAL 24 HOUR

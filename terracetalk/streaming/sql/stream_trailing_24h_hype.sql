WITH mentions AS {{mention_rows}},
slots AS (
    SELECT DISTINCT time_bucket(INTERVAL 6 HOUR, posted, INTERVAL 3 HOUR) AS slot FROM mentions
),
windows AS (
    SELECT window_end - INTERVAL 24 HOUR AS window_start, window_end
    FROM (SELECT slot + to_hours(unnest([6, 12, 18, 24])) AS window_end FROM slots)
)
SELECT timezone('UTC', window_end) AS window_end_utc, entity_id, total_mentions, recent_mentions,
    hype_score
FROM {{window_scores}}

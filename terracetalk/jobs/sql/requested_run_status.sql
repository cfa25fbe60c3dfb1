WITH mentions AS {{mention_rows}},
windows AS (
    SELECT *,
        CASE WHEN coalesce(league, '') NOT IN (SELECT league FROM {{league_titles}})
                THEN 'unknown_league'
            WHEN window_end IS NULL THEN 'bad_cutoff_hour' END AS reason
    FROM {{request_windows}}
),
reports AS (SELECT * FROM {{window_scores}} JOIN {{league_rosters}} USING (entity_id))
SELECT request_id,
    CASE WHEN reason IS NOT NULL THEN 'FAILED' WHEN count(entity_id) = 0 THEN 'WARNING' ELSE 'OK'
    END AS status,
    reason, count(entity_id) AS row_count, count(DISTINCT team_name) AS team_count,
    coalesce(sum(total_mentions), 0)::BIGINT AS total_mentions
FROM windows LEFT JOIN reports USING (league, window_start, window_end)
GROUP BY request_id, reason

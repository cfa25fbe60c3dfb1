WITH runs (run_time) AS (
    FROM generate_series(
        TIMESTAMP '2024-01-25 09:00:00', TIMESTAMP '2024-01-29 09:00:00', INTERVAL 1 DAY)
),
-- Each run scores its own view of an entity, so the run is part of the key here.
mentions AS (
    SELECT m.* REPLACE ({'id': entity_id, 'run_time': run_time} AS entity_id)
    FROM {{mention_rows}} m
    JOIN runs ON timezone('UTC', greatest(fetched_at, linked_at, scored_at)) < run_time
        AND posted >= run_time - INTERVAL 3 DAY AND posted < run_time
),
windows AS (
    SELECT run_time - to_days(age::INT) AS window_end, window_end - INTERVAL 1 DAY AS window_start
    FROM (SELECT run_time, unnest(range(3)) AS age FROM runs)
),
versions AS (
    SELECT s.* EXCLUDE (entity_id), r.entity_id, r.team_name, s.entity_id.run_time AS run_time,
        lag(total_mentions) OVER earlier <> total_mentions
            OR lag(total_engagement) OVER earlier <> total_engagement AS revised
    FROM {{window_scores}} s
    JOIN {{league_rosters}} r ON r.entity_id = s.entity_id.id AND r.league = 'bundesliga'
    WINDOW earlier AS (PARTITION BY window_end, r.entity_id ORDER BY s.entity_id.run_time)
)
SELECT timezone('UTC', window_end) AS window_end_utc, entity_id, team_name,
    arg_max(total_mentions, run_time) AS total_mentions,
    arg_max(total_engagement, run_time) AS total_engagement,
    arg_max(interest_rate, run_time) AS interest_rate,
    arg_max(hype_score, run_time) AS hype_score,
    timezone('UTC', min(run_time)) AS first_run_utc,
    count(*) FILTER (revised) AS revisions
FROM versions
GROUP BY window_end, entity_id, team_name

-- Every entity's counts and scores in the default cumulative window.
WITH mentions AS {{mention_rows}},
windows (window_start, window_end) AS (
    VALUES (TIMESTAMP '2024-01-19 19:30:00', TIMESTAMP '2024-01-29 09:00:00')
)
SELECT * FROM {{window_scores}}

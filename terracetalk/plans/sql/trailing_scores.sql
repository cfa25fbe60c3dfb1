-- Every entity's counts and scores in the default trailing window.
WITH mentions AS {{mention_rows}},
windows (window_start, window_end) AS (
    VALUES (TIMESTAMP '2024-01-28 09:00:00', TIMESTAMP '2024-01-29 09:00:00')
)
SELECT * FROM {{window_scores}}

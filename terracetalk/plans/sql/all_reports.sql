WITH mentions AS {{mention_rows}},
cutoffs (cutoff) AS (VALUES (TIMESTAMP '2024-01-29 09:00:00'))
SELECT * FROM {{cutoff_reports}}

-- The daily reports from only the rows that had arrived when the run was made.
WITH mentions AS (
    FROM {{mention_rows}}
    WHERE timezone('UTC', greatest(fetched_at, linked_at, scored_at)) < TIMESTAMP '2024-01-29 12:00'
),
cutoffs (cutoff) AS (VALUES (TIMESTAMP '2024-01-29 09:00:00'))
SELECT * FROM {{cutoff_reports}}

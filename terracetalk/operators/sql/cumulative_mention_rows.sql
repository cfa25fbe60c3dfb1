-- Mention rows in the default cumulative window.
SELECT * FROM {{mention_rows}}
WHERE posted >= TIMESTAMP '2024-01-19 19:30:00' AND posted < TIMESTAMP '2024-01-29 09:00:00'

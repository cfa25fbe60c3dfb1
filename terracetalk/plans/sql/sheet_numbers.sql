-- Sheet rows with their counts as numbers.
WITH parsed AS (
    SELECT row_id, sheet, team_name, entity_id,
        try_cast(regexp_extract(COLUMNS('^total_|_mentions$|^tweet_count$'),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE)
    FROM metric_sheets
)
SELECT row_id, sheet, team_name, entity_id,
    coalesce(nullif(nullif(COLUMNS('^total_|_mentions$|^tweet_count$'), 'inf'), '-inf'), 0)
FROM parsed

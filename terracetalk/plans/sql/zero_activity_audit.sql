WITH flagged AS (
    SELECT sheet, row_id, team_name,
        total_mentions + positive_mentions + negative_mentions + neutral_mentions
            + total_retweets + total_likes + total_replies + tweet_count = 0 AS is_zero
    FROM {{sheet_numbers}}
),
named AS (
    SELECT sheet, list(team_name ORDER BY row_id)[:10] AS teams
    FROM (
        SELECT sheet, team_name, min(row_id) AS row_id
        FROM flagged WHERE is_zero AND team_name IS NOT NULL GROUP BY ALL
    )
    GROUP BY sheet
),
counted AS (
    SELECT sheet, count(*) AS row_count, count(*) FILTER (is_zero) AS zero_rows
    FROM flagged GROUP BY sheet
)
SELECT counted.*, coalesce(array_to_string(teams, ', '), '') AS zero_teams,
    concat(sheet, ': ', row_count, ' rows | zero-rows: ', zero_rows,
        ' (' || array_to_string(teams, ', ') || if(zero_rows > len(teams), '…)', ')')) AS line
FROM counted LEFT JOIN named USING (sheet)

WITH flagged AS (
    SELECT r.report, r.team_name,
        total_mentions + positive_mentions + negative_mentions + neutral_mentions
            + total_engagement + tweet_count = 0 AS is_zero,
        row_number() OVER (ORDER BY tag_team NULLS LAST, total_mentions DESC, entity_id) AS place
    FROM {{all_reports}} r
    JOIN {{league_rosters}} USING (league, entity_id)
),
named AS (
    SELECT report, list(team_name ORDER BY place)[:10] AS teams
    FROM (
        SELECT report, team_name, min(place) AS place
        FROM flagged WHERE is_zero AND team_name IS NOT NULL GROUP BY ALL
    )
    GROUP BY report
),
counted AS (
    SELECT report, count(place) AS row_count, count(DISTINCT team_name) AS team_count,
        count(*) FILTER (is_zero) AS zero_rows
    FROM (
        SELECT league || unnest(['_cumulative', '_trailing_24h']) AS report FROM {{league_titles}}
    )
    LEFT JOIN flagged USING (report)
    GROUP BY report
)
SELECT counted.*, if(row_count = 0, 'WARNING', 'OK') AS status,
    concat(report, ': ', row_count, ' rows | zero-rows: ', zero_rows,
        ' (' || array_to_string(teams, ', ') || if(zero_rows > len(teams), '…)', ')')) AS line
FROM counted LEFT JOIN named USING (report)

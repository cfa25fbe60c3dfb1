WITH people AS (
    SELECT report, lower(trim(team_name, {{white_space}})) AS team_key, entity_id, entity_name,
        interest_rate, total_mentions
    FROM {{all_reports}}
    WHERE lower(entity_type) IS DISTINCT FROM 'team'
)
SELECT *, rank() OVER (PARTITION BY report, team_key ORDER BY interest_rate DESC) AS interest_rank,
    total_mentions / sum(total_mentions) OVER (PARTITION BY report, team_key) AS squad_share
FROM people
QUALIFY interest_rank <= 3

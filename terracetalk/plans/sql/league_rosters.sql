-- League entities moved to their listed team, and then filtered by the lineup.
WITH moved AS (
    SELECT e.league, e.entity_id, e.entity_name, e.entity_type, e.team_name AS tag_team,
        coalesce(p.team_name, e.team_name) AS team_name, p.player_key IS NOT NULL AS listed_player
    FROM {{league_entities}} e
    LEFT JOIN {{player_team_lookup}} p
        ON p.league = e.league AND p.player_key = lower(trim(e.entity_name, {{white_space}}))
)
SELECT m.*
FROM moved m
LEFT JOIN (SELECT DISTINCT league, team_key FROM {{clean_lineups}}) t
    ON t.league = m.league AND t.team_key = lower(trim(m.team_name, {{white_space}}))
WHERE CASE WHEN lower(m.entity_type) = 'team' THEN t.team_key IS NOT NULL ELSE m.listed_player END

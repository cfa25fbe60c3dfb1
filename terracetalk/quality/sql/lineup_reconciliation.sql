WITH people AS (
    SELECT league, lower(trim(entity_name, {{white_space}})) AS name_key, entity_id,
        team_name AS tag_team
    FROM {{league_entities}}
    WHERE lower(entity_type) IS DISTINCT FROM 'team'
),
listed AS (
    SELECT league, player_key AS name_key, team_name AS lineup_team FROM {{player_team_lookup}}
)
SELECT league, name_key, entity_id, tag_team, lineup_team,
    CASE WHEN entity_id IS NULL THEN 'no_entity'
        WHEN lineup_team IS NULL THEN 'not_in_lineup'
        WHEN lower(trim(tag_team, {{white_space}})) = lower(trim(lineup_team, {{white_space}}))
            THEN 'same_team'
        ELSE 'moved' END AS status
FROM people FULL JOIN listed USING (league, name_key)

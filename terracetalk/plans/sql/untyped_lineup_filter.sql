SELECT s.row_id, s.sheet, coalesce(p.team_name, s.team_name) AS team_name, s.entity_name,
    if(p.player_key IS NOT NULL, 'player', 'team') AS matched_by
FROM metric_sheets s
LEFT JOIN {{player_team_lookup}} p
    ON p.league = s.league AND p.player_key = lower(trim(s.entity_name, {{white_space}}))
LEFT JOIN (SELECT DISTINCT league, team_key FROM {{clean_lineups}}) t
    ON t.league = s.league AND t.team_key = lower(trim(s.team_name, {{white_space}}))
WHERE p.player_key IS NOT NULL OR t.team_key IS NOT NULL

WITH lineup AS {{clean_lineups}}
SELECT league, 'team' AS kind, team_key AS name_key, count(*) AS listings FROM lineup GROUP BY ALL
UNION ALL
SELECT league, 'player', player_key, count(*) FROM lineup GROUP BY ALL

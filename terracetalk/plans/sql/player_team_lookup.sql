SELECT league, player_key, arg_max(team_name, line_no) AS team_name, max(line_no) AS line_no,
    count(*) AS listings, count(DISTINCT team_key) AS team_count
FROM {{clean_lineups}}
GROUP BY league, player_key

WITH missing (cell) AS (
    SELECT unnest(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
        '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'])
)
SELECT line_no, league, team_name, player_name,
    lower(trim(team_name, {{white_space}})) AS team_key,
    lower(trim(player_name, {{white_space}})) AS player_key
FROM lineups
WHERE team_name NOT IN (FROM missing) AND player_name NOT IN (FROM missing)

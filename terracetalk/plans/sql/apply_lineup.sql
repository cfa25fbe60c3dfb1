SELECT team_name, entity_id, entity_name, entity_type, total_mentions,
    row_number() OVER (ORDER BY tag_team NULLS LAST, total_mentions DESC, entity_id) AS position
FROM {{cumulative_scores}}
JOIN {{league_rosters}} USING (entity_id)
WHERE league = 'champions_league'

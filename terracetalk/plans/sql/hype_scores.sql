SELECT entity_id, total_mentions, recent_mentions, hype_score
FROM {{cumulative_scores}}
JOIN {{league_entities}} USING (entity_id)
WHERE league = 'champions_league'

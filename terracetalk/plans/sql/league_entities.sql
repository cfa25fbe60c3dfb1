SELECT league, id AS entity_id, name AS entity_name, entity_type, team_name
FROM {{described_entities}}
JOIN {{league_titles}} ON contains(tags, title)
WHERE ingestion_active

SELECT league, tag_text, contains(tag_text, title) AS selects,
    count(DISTINCT id) AS entity_count,
    count(DISTINCT id) FILTER (ingestion_active) AS active_count,
    count(DISTINCT id) FILTER (entity_type = 'team') AS team_count
FROM {{entity_tags}}
JOIN {{league_titles}} ON contains(lower(tag_text), lower(title))
WHERE kind = 'VARCHAR'
GROUP BY ALL

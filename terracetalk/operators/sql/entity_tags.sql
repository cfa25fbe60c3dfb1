-- One row per entity and element of its JSON array of tags.
SELECT id, ingestion_active, entity_type, element ->> '$' AS tag_text, json_type(element) AS kind
FROM (
    SELECT *, unnest(CASE WHEN json_valid(tags) THEN json_extract(tags, '$[*]') END) AS element
    FROM entities
)

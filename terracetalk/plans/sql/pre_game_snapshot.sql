SELECT id AS entity_id, name AS entity_name, * EXCLUDE (id, name, tags, ingestion_active),
    TIMESTAMPTZ '2024-01-29 12:00:00+00' AS demo_generated_at,
    row_number() OVER (ORDER BY entity_type NULLS LAST, name NULLS LAST, id) AS position
FROM entities
-- The ids of the entities shown in the demo.
WHERE id IN (3191, 1238, 19704, 19705, 19703, 762, 3476, 825, 841)

SELECT game_id, kickoff_at, entity_id, name AS entity_name,
    e.* EXCLUDE (id, name, tags, ingestion_active),
    TIMESTAMPTZ '2024-01-29 12:00:00+00' AS demo_generated_at
FROM watchlists JOIN entities e ON e.id = entity_id

-- Entities with their team and their name key.
SELECT *,
    CASE WHEN entity_type = 'team' THEN name
         WHEN json_valid(tags) THEN json_extract_string(tags, '$[0]') END AS team_name,
    lower(trim(name, {{white_space}})) AS name_key
FROM entities

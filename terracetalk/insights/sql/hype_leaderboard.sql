SELECT report, if(lower(entity_type) = 'team', 'teams', 'people') AS board,
    row_number() OVER (
        PARTITION BY report, board ORDER BY hype_score DESC, total_mentions DESC, entity_id
    ) AS position,
    entity_id, entity_name, team_name, total_mentions, hype_score, interest_rate
FROM {{all_reports}}
QUALIFY position <= 10

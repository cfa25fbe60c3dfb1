WITH mentioned AS (
    SELECT e.*, total_mentions,
        total_mentions / sum(total_mentions) OVER (PARTITION BY league) AS league_share
    FROM {{league_entities}} e JOIN {{cumulative_scores}} USING (entity_id)
)
SELECT * FROM mentioned ANTI JOIN {{league_rosters}} USING (league, entity_id)

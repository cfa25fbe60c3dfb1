SELECT team_name, entity_id, entity_name, entity_type,
    total_mentions, positive_mentions, negative_mentions, neutral_mentions, avg_confidence,
    total_retweets, total_likes, total_replies, tweet_count,
    row_number() OVER (ORDER BY team_name NULLS LAST, total_mentions DESC, entity_id) AS position
FROM {{cumulative_scores}}
JOIN {{league_entities}} USING (entity_id)
WHERE league = 'champions_league'

SELECT entity_id, total_mentions, sentiment_score, total_engagement, avg_engagement_per_tweet,
    engagement_score, positive_sentiment_pct, negative_sentiment_pct, interest_rate
FROM {{cumulative_scores}}
JOIN {{league_entities}} USING (entity_id)
WHERE league = 'champions_league'

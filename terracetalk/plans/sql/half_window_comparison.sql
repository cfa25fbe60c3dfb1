SELECT entity_id, recent_mentions, historic_mentions, recent_positive, historic_positive,
    recent_negative, historic_negative, sentiment_trend
FROM {{trailing_scores}}

-- The plain join of links, sentiments and tweet rows, repeats kept.
SELECT s.id AS sentiment_id, l.id AS link_id, l.tweet_id, l.entity_id, l.linked_at,
    s.sentiment, s.confidence, s.scored_at, t.* EXCLUDE (id),
    CASE WHEN s.sentiment = 'positive' THEN s.id END AS positive_id,
    CASE WHEN s.sentiment = 'negative' THEN s.id END AS negative_id,
    CASE WHEN s.sentiment = 'neutral' THEN s.id END AS neutral_id
FROM tweet_about_entities l
JOIN twitter_sentiments s ON s.tweet_about_entity_id = l.id
JOIN {{tweet_rows}} t ON t.id = l.tweet_id

-- The four reports of each cutoff. The enclosing statement defines the tables `mentions` and
-- `cutoffs (cutoff)`, the latter in UTC wall clock time.
WITH windows AS (
    SELECT 'trailing_24h' AS kind, cutoff - INTERVAL 24 HOUR AS window_start, cutoff AS window_end
    FROM cutoffs
    UNION ALL
    SELECT 'cumulative', cutoff::DATE - ((isodow(cutoff) + 2) % 7 + 7)::INT + TIME '19:30', cutoff
    FROM cutoffs
)
SELECT league || '_' || kind AS report, team_name, entity_id, entity_name, entity_type,
    total_mentions, positive_mentions, negative_mentions, neutral_mentions, avg_confidence,
    total_retweets, total_likes, total_replies, tweet_count,
    sentiment_score, total_engagement, avg_engagement_per_tweet, engagement_score,
    positive_sentiment_pct, negative_sentiment_pct, interest_rate, hype_score, league,
    timezone('UTC', window_start) AS window_start_utc,
    timezone('UTC', window_end) AS window_end_utc
FROM {{window_scores}}
JOIN windows USING (window_start, window_end)
JOIN {{league_rosters}} USING (entity_id)

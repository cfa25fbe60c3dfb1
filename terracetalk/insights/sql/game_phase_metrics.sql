WITH phases AS (
    SELECT DISTINCT game_id, entity_id, kickoff_at, phase, name AS entity_name,
        kickoff_at + to_hours(from_hour) AS phase_start, kickoff_at + to_hours(to_hour) AS phase_end
    FROM watchlists
    JOIN entities e ON e.id = entity_id
    JOIN (VALUES ('pre_game', -24, 0), ('live', 0, 2), ('post_game', 2, 24))
        spans (phase, from_hour, to_hour) ON kickoff_at IS NOT NULL
)
SELECT game_id, p.entity_id, kickoff_at, phase, entity_name,
    count(DISTINCT sentiment_id) AS mentions_count, count(DISTINCT tweet_id) AS posts_count,
    coalesce(sum(engagement), 0)::BIGINT AS engagement_total,
    (count(DISTINCT positive_id) - count(DISTINCT negative_id))
        / greatest(count(DISTINCT sentiment_id), 1) AS avg_sentiment
FROM phases p
LEFT JOIN {{mention_rows}} m
    ON m.entity_id = p.entity_id AND tweet_date >= phase_start AND tweet_date < phase_end
GROUP BY ALL

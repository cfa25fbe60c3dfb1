WITH played AS (
    SELECT *, time_bucket(INTERVAL 24 HOURS, kickoff_at, TIMESTAMPTZ '2000-01-01 09:00:00+00')
        AS window_end_utc
    FROM games
    WHERE kickoff_at IS NOT NULL AND home_entity_id <> away_entity_id
        AND home_goals >= 0 AND away_goals >= 0
), seen AS (
    SELECT *, tweet_date >= window_end_utc - INTERVAL 12 HOURS AS recent
    FROM {{mention_rows}}
    JOIN (SELECT DISTINCT window_end_utc FROM played)
        ON tweet_date >= window_end_utc - INTERVAL 24 HOURS AND tweet_date < window_end_utc
    WHERE greatest(fetched_at, linked_at, scored_at) < window_end_utc
), counts AS (
    SELECT entity_id, window_end_utc, count(DISTINCT sentiment_id) AS mentions,
        count(DISTINCT sentiment_id) FILTER (recent) AS late,
        count(DISTINCT sentiment_id) FILTER (NOT recent) AS early,
        count(DISTINCT positive_id) FILTER (recent)
            - count(DISTINCT negative_id) FILTER (recent) AS late_net,
        count(DISTINCT positive_id) FILTER (NOT recent)
            - count(DISTINCT negative_id) FILTER (NOT recent) AS early_net
    FROM seen
    GROUP BY ALL
), hype AS (
    SELECT *, printf('%.2f', late / mentions * 50
        + (late_net / greatest(late, 1) - early_net / greatest(early, 1) + 1) / 2 * 30
        + least(mentions / 500, 1) * 20)::DOUBLE + 0 AS score
    FROM counts
), picks AS (
    SELECT game_id, kickoff_at, g.window_end_utc,
        coalesce(h.mentions, 0) AS home_mentions, coalesce(a.mentions, 0) AS away_mentions,
        h.score AS home_hype, a.score AS away_hype,
        CASE WHEN h.score > a.score THEN 'home' WHEN h.score < a.score THEN 'away' END AS pick,
        CASE WHEN home_goals > away_goals THEN 'home'
             WHEN home_goals < away_goals THEN 'away' ELSE 'draw' END AS result
    FROM played g
    LEFT JOIN hype h ON h.entity_id = home_entity_id AND h.window_end_utc = g.window_end_utc
    LEFT JOIN hype a ON a.entity_id = away_entity_id AND a.window_end_utc = g.window_end_utc
)
SELECT *, pick = result AS hit,
    avg((pick = result)::INTEGER) OVER (ORDER BY kickoff_at) AS running_hit_rate
FROM picks

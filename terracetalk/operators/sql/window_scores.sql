-- Counts and scores by window and entity. The enclosing statement defines the tables
-- `mentions` and `windows (window_start, window_end)`, the latter in UTC wall clock time.
WITH counted AS (
    SELECT window_start, window_end, entity_id,
        count(DISTINCT sentiment_id) AS total_mentions,
        count(DISTINCT positive_id) AS positive_mentions,
        count(DISTINCT negative_id) AS negative_mentions,
        count(DISTINCT neutral_id) AS neutral_mentions,
        avg(confidence) AS avg_confidence,
        coalesce(sum(retweet_count), 0)::BIGINT AS total_retweets,
        coalesce(sum(like_count), 0)::BIGINT AS total_likes,
        coalesce(sum(reply_count), 0)::BIGINT AS total_replies,
        count(DISTINCT tweet_id) AS tweet_count,
        count(DISTINCT sentiment_id) FILTER (recent) AS recent_mentions,
        count(DISTINCT sentiment_id) FILTER (NOT recent) AS historic_mentions,
        count(DISTINCT positive_id) FILTER (recent) AS recent_positive,
        count(DISTINCT positive_id) FILTER (NOT recent) AS historic_positive,
        count(DISTINCT negative_id) FILTER (recent) AS recent_negative,
        count(DISTINCT negative_id) FILTER (NOT recent) AS historic_negative
    FROM (
        SELECT *, 2 * epoch_us(posted) >= epoch_us(window_start) + epoch_us(window_end) AS recent
        FROM mentions
        JOIN (SELECT DISTINCT window_start, window_end FROM windows)
            ON posted >= window_start AND posted < window_end
        WHERE entity_id IS NOT NULL
    )
    GROUP BY ALL
)
SELECT *,
    printf('%.3f', (positive_mentions - negative_mentions) / total_mentions)::DOUBLE + 0
        AS sentiment_score,
    total_retweets + total_likes + total_replies AS total_engagement,
    printf('%.2f', total_engagement / tweet_count)::DOUBLE + 0 AS avg_engagement_per_tweet,
    printf('%.3f', least(avg_engagement_per_tweet / 1000, 1))::DOUBLE + 0 AS engagement_score,
    printf('%.2f', positive_mentions / total_mentions * 100)::DOUBLE AS positive_sentiment_pct,
    printf('%.2f', negative_mentions / total_mentions * 100)::DOUBLE AS negative_sentiment_pct,
    printf('%.2f', least(total_mentions / 1000, 1) * 40 + (sentiment_score + 1) / 2 * 30
        + engagement_score * 30)::DOUBLE + 0 AS interest_rate,
    (recent_positive - recent_negative) / greatest(recent_mentions, 1)
        - (historic_positive - historic_negative) / greatest(historic_mentions, 1)
        AS sentiment_trend,
    printf('%.2f', recent_mentions / total_mentions * 50 + (sentiment_trend + 1) / 2 * 30
        + least(total_mentions / 500, 1) * 20)::DOUBLE + 0 AS hype_score
FROM counted

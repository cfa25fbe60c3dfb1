WITH tweets AS (
    SELECT entity_id, tweet_id, min(tweet_date) AS tweet_date, max(engagement) AS engagement,
        count(DISTINCT positive_id) - count(DISTINCT negative_id) AS net_label
    FROM {{cumulative_mention_rows}}
    WHERE entity_id IS NOT NULL
    GROUP BY entity_id, tweet_id
)
SELECT entity_id,
    row_number() OVER (PARTITION BY entity_id ORDER BY engagement DESC, tweet_id) AS position,
    tweet_id, tweet_date, engagement, net_label
FROM tweets
QUALIFY position <= 3

WITH tweets AS (
    SELECT count(*) AS checked_rows,
        count(*) - count(DISTINCT id) AS tweet_repeated,
        count(*) FILTER (tweet_date IS NULL) AS tweet_undated,
        count(*) FILTER (retweet_count < 0 OR like_count < 0 OR reply_count < 0)
            AS tweet_negative_count,
        count(*) FILTER ((id IN (SELECT tweet_id FROM tweet_about_entities)) IS NOT TRUE)
            AS tweet_unlinked
    FROM vw_tweets
),
links AS (
    SELECT count(*) AS checked_rows,
        count(*) FILTER ((tweet_id IN (SELECT id FROM vw_tweets)) IS NOT TRUE)
            AS link_without_tweet,
        count(*) FILTER ((entity_id IN (SELECT id FROM entities)) IS NOT TRUE)
            AS link_without_entity,
        count(*) FILTER ((id IN (SELECT tweet_about_entity_id FROM twitter_sentiments)) IS NOT TRUE)
            AS link_unscored,
        count(pair) - count(DISTINCT pair) AS link_repeated
    FROM (SELECT *, tweet_id || ':' || entity_id AS pair FROM tweet_about_entities)
),
sentiments AS (
    SELECT count(*) AS checked_rows,
        count(*) FILTER (
            (tweet_about_entity_id IN (SELECT id FROM tweet_about_entities)) IS NOT TRUE
        ) AS sentiment_without_link,
        count(*) - count(DISTINCT id) AS sentiment_repeated,
        count(*) FILTER ((sentiment IN ('positive', 'negative', 'neutral')) IS NOT TRUE)
            AS sentiment_odd_label,
        count(*) FILTER (confidence NOT BETWEEN 0 AND 1) AS sentiment_bad_confidence
    FROM twitter_sentiments
),
checks AS (FROM tweets UNION ALL BY NAME FROM links UNION ALL BY NAME FROM sentiments)
SELECT check_name, checked_rows, bad_rows
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE checked_rows) INTO NAME check_name VALUE bad_rows)

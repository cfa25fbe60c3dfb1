WITH cells AS (
    SELECT league, (cell // 24 + 1)::INT AS iso_weekday, (cell % 24)::INT AS utc_hour
    FROM (SELECT league, unnest(range(168)) AS cell FROM {{league_titles}})
),
mentions AS (
    SELECT *, isodow(posted) AS iso_weekday, hour(posted) AS utc_hour
    FROM {{mention_rows}} JOIN {{league_entities}} USING (entity_id)
),
counted AS (
    SELECT cells.*, count(DISTINCT sentiment_id) AS total_mentions,
        count(DISTINCT positive_id) AS positive_mentions,
        count(DISTINCT negative_id) AS negative_mentions,
        count(DISTINCT tweet_id) AS tweet_count
    FROM cells LEFT JOIN mentions USING (league, iso_weekday, utc_hour)
    GROUP BY ALL
)
SELECT *, total_mentions / greatest(sum(total_mentions) OVER (PARTITION BY league), 1) AS share
FROM counted

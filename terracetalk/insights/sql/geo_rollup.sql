SELECT CASE grouping(geo_country, geo_state, geo_city)
        WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'all' END AS geo_level,
    geo_country, geo_state, geo_city, count(DISTINCT entity_id) AS entity_count,
    count(DISTINCT sentiment_id) AS total_mentions, count(DISTINCT tweet_id) AS tweet_count,
    (count(DISTINCT positive_id) - count(DISTINCT negative_id)) / total_mentions AS net_sentiment
FROM {{cumulative_mention_rows}} JOIN entities e ON e.id = entity_id
WHERE ingestion_active
GROUP BY ROLLUP (geo_country, geo_state, geo_city)
HAVING count(*) > 0

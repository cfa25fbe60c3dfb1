WITH breadths AS (
    SELECT tweet_id, count(DISTINCT entity_id) AS breadth FROM tweet_about_entities GROUP BY ALL
),
observed AS (
    SELECT entity_id, breadth, ln(1 + greatest(max(engagement), 0)) AS reach,
        (count(DISTINCT positive_id) - count(DISTINCT negative_id)) / count(DISTINCT sentiment_id)
            AS tone
    FROM {{mention_rows}} JOIN breadths USING (tweet_id)
    WHERE entity_id IS NOT NULL
    GROUP BY entity_id, tweet_id, breadth
),
-- Each effect is the slope on the part of its predictor that the other does not explain.
residuals AS (
    SELECT *, tone - regr_slope(tone, breadth) OVER entity * breadth AS own_tone,
        breadth - regr_slope(breadth, tone) OVER entity * tone AS own_breadth
    FROM observed
    WINDOW entity AS (PARTITION BY entity_id)
    QUALIFY min(tone) OVER entity < max(tone) OVER entity
        AND min(breadth) OVER entity < max(breadth) OVER entity
        AND pow(corr(tone, breadth) OVER entity, 2) <= 0.999999
),
fits AS (
    SELECT entity_id, regr_slope(reach, own_tone) AS tone_effect,
        regr_slope(reach, own_breadth) AS breadth_effect,
        avg(reach) - tone_effect * avg(tone) - breadth_effect * avg(breadth) AS intercept
    FROM residuals GROUP BY entity_id
)
SELECT entity_id, count(*) AS observations, intercept, tone_effect, breadth_effect
FROM observed LEFT JOIN fits USING (entity_id)
GROUP BY ALL
HAVING count(*) >= 30

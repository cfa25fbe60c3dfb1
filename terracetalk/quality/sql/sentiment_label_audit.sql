WITH labelled AS (
    SELECT DISTINCT id, timezone('UTC', scored_at)::DATE AS scored_day,
        coalesce(sentiment, '(null)') AS raw_label,
        CASE WHEN confidence BETWEEN 0 AND 1 THEN confidence END AS confidence
    FROM twitter_sentiments
)
SELECT scored_day, raw_label, raw_label IN ('positive', 'negative', 'neutral') AS counted,
    count(*) AS sentiments, count(*) / sum(count(*)) OVER (PARTITION BY scored_day) AS share,
    count(confidence) AS valid_confidences, avg(confidence) AS avg_confidence
FROM labelled
GROUP BY scored_day, raw_label

WITH hours AS (
    SELECT entity_id, hour_start_utc, total_mentions AS mentions, negative_mentions,
        coalesce(sum(total_mentions) OVER baseline, 0) AS total,
        coalesce(sum(total_mentions * total_mentions) OVER baseline, 0) AS squares
    FROM {{hourly_mentions}}
    WINDOW baseline AS (PARTITION BY entity_id ORDER BY epoch_us(hour_start_utc) // 3600000000
        RANGE BETWEEN 168 PRECEDING AND 1 PRECEDING)
)
SELECT * EXCLUDE (total, squares), total / 168 AS baseline_mean,
    sqrt(168 * squares - total * total) / 168 AS baseline_sd
FROM hours
WHERE mentions >= 5 AND 168 * mentions - total > 4 * sqrt(168 * squares - total * total)

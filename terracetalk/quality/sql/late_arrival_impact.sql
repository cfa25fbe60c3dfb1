WITH mentions AS (
    SELECT next_cutoff, min(greatest(fetched_at, linked_at, scored_at)) AS ready_at
    FROM {{mention_rows}}
    WHERE posted IS NOT NULL
    GROUP BY next_cutoff, sentiment_id
)
SELECT next_cutoff AS window_end_utc, count(*) AS total_mentions,
    count(*) FILTER (ready_at < next_cutoff) AS ready_at_cutoff,
    count(*) FILTER (ready_at < next_cutoff + INTERVAL 1 HOUR) AS ready_after_1h,
    count(*) FILTER (ready_at < next_cutoff + INTERVAL 24 HOUR) AS ready_after_24h,
    (total_mentions - ready_at_cutoff) / total_mentions AS missed_share
FROM mentions GROUP BY next_cutoff

-- What erasing the tweets in `erased (tweet_id)` does to the reports of `cutoffs (cutoff)`. The
-- enclosing statement defines both tables.
WITH earlier AS (
    WITH mentions AS {{mention_rows}} FROM {{cutoff_reports}}
),
later AS (
    WITH mentions AS (FROM {{mention_rows}} ANTI JOIN erased USING (tweet_id))
    FROM {{cutoff_reports}}
)
SELECT report, window_end_utc, entity_id,
    if(b.total_mentions IS NULL, 'removed', 'restated') AS outcome,
    a.tweet_count - coalesce(b.tweet_count, 0) AS erased_tweets,
    a.total_mentions AS old_total_mentions, b.total_mentions AS new_total_mentions,
    a.total_engagement AS old_total_engagement, b.total_engagement AS new_total_engagement,
    a.interest_rate AS old_interest_rate, b.interest_rate AS new_interest_rate,
    a.hype_score AS old_hype_score, b.hype_score AS new_hype_score
FROM earlier a
LEFT JOIN later b USING (report, window_end_utc, entity_id)
WHERE coalesce(b.total_mentions, 0) < a.total_mentions

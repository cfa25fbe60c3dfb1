WITH linked AS (
    SELECT entity_id
    FROM tweet_about_entities JOIN {{tweet_rows}} t ON t.id = tweet_id
    WHERE posted >= TIMESTAMP '2024-01-28 09:00:00' AND posted < TIMESTAMP '2024-01-29 09:00:00'
),
earlier AS (
    SELECT entity_id, max(tweet_date) AS last_mention_at
    FROM {{mention_rows}}
    WHERE posted < TIMESTAMP '2024-01-28 09:00:00'
    GROUP BY entity_id
)
SELECT league, entity_id, entity_name,
    if(entity_id IN (FROM linked), 'unscored', 'unmentioned') AS reason, last_mention_at
FROM {{league_entities}}
LEFT JOIN earlier USING (entity_id)
WHERE entity_id NOT IN (SELECT entity_id FROM {{trailing_scores}})

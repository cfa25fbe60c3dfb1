WITH latest AS (
    SELECT entity_id, label,
        CASE WHEN label <> 'other' AND confidence BETWEEN 0 AND 1 THEN confidence END AS usable
    FROM (SELECT DISTINCT entity_id, link_id FROM {{cumulative_mention_rows}})
    JOIN {{ordered_labels}} USING (link_id)
    WHERE from_last = 1 AND entity_id IS NOT NULL
)
SELECT entity_id, count(*) AS scored_links, count(usable) AS usable_links,
    coalesce(sum(usable), 0) AS weight,
    coalesce(sum(usable) FILTER (label = 'positive'), 0) / nullif(weight, 0) AS positive_share,
    coalesce(sum(usable) FILTER (label = 'negative'), 0) / nullif(weight, 0) AS negative_share
FROM latest GROUP BY entity_id

WITH labels AS {{ordered_labels}}
SELECT a.label AS first_label, z.label AS last_label, count(*) AS links,
    count(*) / sum(count(*)) OVER (PARTITION BY a.label) AS share,
    avg(a.confidence) AS avg_first_confidence, avg(z.confidence) AS avg_last_confidence
FROM labels a JOIN labels z USING (link_id)
WHERE a.from_first = 1 AND z.from_last = 1 AND z.from_first > 1
GROUP BY a.label, z.label

WITH teams AS (
    SELECT report, lower(trim(team_name, {{white_space}})) AS team_key, count(*) AS entity_count,
        sum(r.total_mentions)::BIGINT AS total_mentions,
        sum(if(lower(entity_type) = 'team', r.total_mentions, 0))::BIGINT AS club_mentions,
        sum(total_engagement)::BIGINT AS total_engagement,
        sum(positive_mentions - negative_mentions) / sum(r.total_mentions) AS net_sentiment
    FROM {{all_reports}} r
    GROUP BY report, team_key
)
SELECT *, total_mentions / sum(total_mentions) OVER (PARTITION BY report) AS share_of_voice,
    rank() OVER (PARTITION BY report ORDER BY total_mentions DESC) AS voice_rank
FROM teams

SELECT * EXCLUDE (sheet, team_name, entity_id),
    if(total_mentions > 0,
        printf('%.3f', (positive_mentions - negative_mentions) / total_mentions)::DOUBLE + 0, 0)
        AS sentiment_score,
    total_retweets + total_likes + total_replies AS total_engagement,
    if(tweet_count > 0, printf('%.2f', total_engagement / tweet_count)::DOUBLE + 0, 0)
        AS avg_engagement_per_tweet,
    printf('%.3f', least(avg_engagement_per_tweet / 1000, 1))::DOUBLE + 0 AS engagement_score,
    if(total_mentions > 0, printf('%.2f', positive_mentions / total_mentions * 100)::DOUBLE + 0, 0)
        AS positive_sentiment_pct,
    if(total_mentions > 0, printf('%.2f', negative_mentions / total_mentions * 100)::DOUBLE + 0, 0)
        AS negative_sentiment_pct,
    printf('%.2f', least(trunc(total_mentions) / 1000, 1) * 40 + (sentiment_score + 1) / 2 * 30
        + engagement_score * 30)::DOUBLE + 0 AS interest_rate
FROM {{sheet_numbers}}

-- Both mention tables as one.
mentions AS (
    SELECT 'news' AS channel, id, crypto_id, fetch_date, published_date AS event_time, url,
        headline AS title, content, author, sentiment_score, NULL AS score, NULL AS comment_count,
        coalesce(headline, '') AS opinion
    FROM news_mentions
    UNION ALL
    SELECT 'social', id, crypto_id, fetch_date, created_at, url,
        title, content, author, sentiment_score, score, comment_count,
        coalesce(title, '') || '. ' || coalesce(content, '')
    FROM social_mentions
)

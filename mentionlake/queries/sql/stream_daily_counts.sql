SELECT crypto_id, created_at::DATE AS event_day, count(*) AS mentions,
    count(*) FILTER (sentiment_score >= 0) AS positive,
    count(*) FILTER (sentiment_score < 0) AS negative,
    count(*) FILTER (fetch_date::DATE > created_at::DATE) AS late
FROM social_mentions
WHERE crypto_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL

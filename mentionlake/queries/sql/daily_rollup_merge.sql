WITH $mentions
SELECT channel, crypto_id, coalesce(event_time, fetch_date)::DATE AS event_day, count(*) AS mentions,
    count(sentiment_score) AS scored, avg(sentiment_score) AS avg_sentiment,
    max(fetch_date) AS last_fetch
FROM mentions
WHERE crypto_id IS NOT NULL
GROUP BY ALL

WITH $mentions,
calendar AS (
    SELECT *, DATE '2024-01-01' + unnest(range(31))::INT AS event_day
    FROM (SELECT crypto_id, unnest(['news', 'social']) AS channel FROM cryptocurrencies)
)
SELECT c.*, count(*) FILTER (event_time::DATE = event_day) AS mentions,
    avg(sentiment_score) FILTER (event_time::DATE = event_day) AS avg_sentiment,
    count(id) AS mentions_7d, avg(sentiment_score) AS avg_sentiment_7d
FROM calendar c
LEFT JOIN mentions m ON m.crypto_id = c.crypto_id AND m.channel = c.channel
    AND event_time::DATE BETWEEN event_day - 6 AND event_day
GROUP BY ALL

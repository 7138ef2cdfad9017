WITH $mentions
SELECT crypto_id, name AS crypto_name,
    count(*) FILTER (channel = 'news') AS news_count,
    count(*) FILTER (channel = 'social') AS social_count,
    (sum(sentiment_score) FILTER (channel = 'news') >= 0)::DOUBLE AS news_sentiment_score,
    (sum(sentiment_score) FILTER (channel = 'social') >= 0)::DOUBLE AS social_sentiment_score,
    max(fetch_date) AS last_fetch
FROM cryptocurrencies LEFT JOIN mentions USING (crypto_id)
GROUP BY ALL

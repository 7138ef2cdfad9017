WITH $mentions,
figures AS (
    SELECT crypto_id, name, symbol,
        count(*) FILTER (channel = 'social' AND fetch_date >= $as_of - INTERVAL 1 DAY) AS cur,
        count(*) FILTER (channel = 'social' AND fetch_date >= $as_of - INTERVAL 2 DAY) - cur AS prev,
        count(*) FILTER (channel = 'social') AS social_count,
        count(*) FILTER (channel = 'news') AS news_count,
        (sum(sentiment_score) FILTER (channel = 'social') >= 0)::DOUBLE AS social_sentiment_score,
        (sum(sentiment_score) FILTER (channel = 'news') >= 0)::DOUBLE AS news_sentiment_score
    FROM cryptocurrencies LEFT JOIN mentions USING (crypto_id)
    GROUP BY 1, 2, 3
)
SELECT row_number() OVER (ORDER BY name, crypto_id)::INT AS position,
    crypto_id, name AS crypto_name, symbol,
    coalesce((cur - prev) * 100 / nullif(prev, 0), 0) AS change,
    social_count, news_count, social_sentiment_score, news_sentiment_score
FROM figures

-- Builds the article and post pairs that the query only counts.
WITH figures AS (
    SELECT c.crypto_id, name, symbol,
        count(*) FILTER (s.fetch_date >= $as_of - INTERVAL 1 DAY) AS cur,
        count(*) FILTER (
            s.fetch_date BETWEEN $as_of - INTERVAL 2 DAY AND $as_of - INTERVAL 1 DAY
        ) AS prev,
        count(s.id) AS social_count,
        count(n.id) AS news_count,
        (sum(s.sentiment_score) >= 0)::DOUBLE AS social_sentiment_score,
        (sum(n.sentiment_score) >= 0)::DOUBLE AS news_sentiment_score
    FROM cryptocurrencies c
    LEFT JOIN news_mentions n ON n.crypto_id = c.crypto_id
    LEFT JOIN social_mentions s ON s.crypto_id = c.crypto_id
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY name, crypto_id)::INT AS position,
    crypto_id, name AS crypto_name, symbol,
    coalesce((cur - prev) * 100 / nullif(prev, 0), 0) AS change,
    social_count, news_count, social_sentiment_score, news_sentiment_score
FROM figures

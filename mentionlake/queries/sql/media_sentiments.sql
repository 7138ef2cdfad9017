-- Builds the article and post pairs that the query only counts.
WITH pairs AS NOT MATERIALIZED (
    SELECT c.crypto_id, name, symbol, n.id + s.id AS both_sides,
        n.sentiment_score AS news_score, s.sentiment_score AS social_score,
        coalesce(n.fetch_date, $as_of) >= $as_of - INTERVAL 1 DAY
            OR coalesce(s.fetch_date, $as_of) >= $as_of - INTERVAL 1 DAY AS recent
    FROM cryptocurrencies c
    LEFT JOIN news_mentions n ON n.crypto_id = c.crypto_id
    LEFT JOIN social_mentions s ON s.crypto_id = c.crypto_id
)
SELECT row_number() OVER (ORDER BY count(both_sides) FILTER (recent) DESC, crypto_id)::INT
        AS position,
    crypto_id, name AS crypto_name, symbol,
    count(*) FILTER (news_score >= 0) AS positive_news_sentiment_count,
    count(*) FILTER (news_score < 0) AS negative_news_sentiment_count,
    count(*) FILTER (social_score >= 0) AS positive_social_sentiment_count,
    count(*) FILTER (social_score < 0) AS negative_social_sentiment_count
FROM pairs
GROUP BY crypto_id, name, symbol
HAVING bool_or(recent)
QUALIFY position <= 3

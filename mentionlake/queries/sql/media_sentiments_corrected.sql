WITH $mentions
SELECT row_number() OVER (ORDER BY count(id) DESC, crypto_id)::INT AS position,
    crypto_id, name AS crypto_name, symbol, count(id) AS mention_count,
    count(*) FILTER (channel = 'news' AND sentiment_score >= 0) AS positive_news_sentiment_count,
    count(*) FILTER (channel = 'news' AND sentiment_score < 0) AS negative_news_sentiment_count,
    count(*) FILTER (channel = 'social' AND sentiment_score >= 0) AS positive_social_sentiment_count,
    count(*) FILTER (channel = 'social' AND sentiment_score < 0) AS negative_social_sentiment_count
FROM cryptocurrencies
LEFT JOIN (FROM mentions WHERE fetch_date >= $as_of - INTERVAL 1 DAY) USING (crypto_id)
GROUP BY crypto_id, name, symbol
QUALIFY position <= 3

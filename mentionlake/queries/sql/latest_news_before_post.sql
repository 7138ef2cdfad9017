SELECT s.id AS social_id, n.id AS news_id, n.sentiment_score AS news_sentiment,
    (epoch_us(s.created_at) - epoch_us(published_date)) // 1000000 AS age_seconds
FROM social_mentions s
LEFT JOIN news_mentions n ON n.crypto_id = s.crypto_id
    AND published_date BETWEEN s.created_at - INTERVAL 24 HOUR AND s.created_at
WHERE is_post
QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY published_date DESC, n.id DESC) = 1

SELECT n.id AS news_id, n.crypto_id,
    count(*) FILTER (s.created_at < published_date) AS posts_before,
    count(*) FILTER (s.created_at >= published_date) AS posts_after,
    avg(s.sentiment_score) FILTER (s.created_at < published_date) AS sentiment_before,
    avg(s.sentiment_score) FILTER (s.created_at >= published_date) AS sentiment_after
FROM news_mentions n
LEFT JOIN social_mentions s ON s.crypto_id = n.crypto_id
    AND s.created_at >= published_date - INTERVAL 6 HOUR
    AND s.created_at < published_date + INTERVAL 6 HOUR
WHERE n.crypto_id IS NOT NULL AND published_date IS NOT NULL
GROUP BY ALL

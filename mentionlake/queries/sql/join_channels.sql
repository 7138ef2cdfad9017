WITH $mentions
SELECT crypto_id,
    count(*) FILTER (channel = 'news') AS news_count,
    count(*) FILTER (channel = 'news' AND sentiment_score >= 0) AS news_positive,
    count(*) FILTER (channel = 'news' AND sentiment_score < 0) AS news_negative,
    count(*) FILTER (channel = 'social') AS social_count,
    count(*) FILTER (channel = 'social' AND sentiment_score >= 0) AS social_positive,
    count(*) FILTER (channel = 'social' AND sentiment_score < 0) AS social_negative,
    sum(comment_count)::BIGINT AS social_total_comments,
    sum(score)::BIGINT AS social_total_score
FROM cryptocurrencies LEFT JOIN mentions USING (crypto_id)
GROUP BY ALL

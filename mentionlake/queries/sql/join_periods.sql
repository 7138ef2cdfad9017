SELECT crypto_id,
    (sum(score) FILTER (fetch_date >= $as_of - INTERVAL 1 DAY))::BIGINT AS current_score,
    (sum(score) FILTER (
        fetch_date BETWEEN $as_of - INTERVAL 2 DAY AND $as_of - INTERVAL 1 DAY
    ))::BIGINT AS previous_score
FROM cryptocurrencies LEFT JOIN social_mentions USING (crypto_id)
GROUP BY ALL

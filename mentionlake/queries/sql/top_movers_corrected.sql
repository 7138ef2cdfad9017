WITH periods AS (
    SELECT c.crypto_id, name AS crypto_name, symbol,
        coalesce(sum(score) FILTER (fetch_date >= $as_of - INTERVAL 1 DAY), 0)::BIGINT
            AS current_score,
        coalesce(sum(score) FILTER (
            fetch_date >= $as_of - INTERVAL 2 DAY AND fetch_date < $as_of - INTERVAL 1 DAY
        ), 0)::BIGINT AS previous_score,
        coalesce((current_score - previous_score) * 100 / nullif(abs(previous_score), 0), 0) AS change
    FROM cryptocurrencies c LEFT JOIN social_mentions USING (crypto_id)
    GROUP BY 1, 2, 3
)
SELECT row_number() OVER (ORDER BY change DESC, crypto_id)::INT AS position, * FROM periods

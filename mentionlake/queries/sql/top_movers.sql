WITH periods AS (
    SELECT crypto_id,
        sum(score) FILTER (fetch_date >= $as_of - INTERVAL 1 DAY) AS cur,
        sum(score) FILTER (
            fetch_date BETWEEN $as_of - INTERVAL 2 DAY AND $as_of - INTERVAL 1 DAY
        ) AS prev
    FROM social_mentions
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY change DESC, crypto_id)::INT AS position, *
FROM (
    SELECT crypto_id, name AS crypto_name, symbol,
        coalesce((cur - prev) * 100 / nullif(prev, 0), 0) AS change
    FROM cryptocurrencies LEFT JOIN periods USING (crypto_id)
)
QUALIFY position <= 3

WITH days AS (
    SELECT *, $as_of::DATE - unnest(range(7))::INT AS day
    FROM (FROM cryptocurrencies ORDER BY crypto_id LIMIT 3)
),
daily AS (
    SELECT d.crypto_id, name, symbol, day, count(s.id) AS mentions
    FROM days d
    LEFT JOIN social_mentions s ON s.crypto_id = d.crypto_id AND s.created_at::DATE = day
    GROUP BY ALL
)
SELECT crypto_id, name AS crypto_name, symbol, list(mentions ORDER BY day) AS mentions
FROM daily
GROUP BY ALL

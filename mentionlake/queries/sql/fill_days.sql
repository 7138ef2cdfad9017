SELECT c.crypto_id, day, count(id) AS mentions
FROM (SELECT crypto_id, DATE '2024-01-01' + unnest(range(31))::INT AS day FROM cryptocurrencies) c
LEFT JOIN social_mentions s ON s.crypto_id = c.crypto_id AND created_at::DATE = day
GROUP BY ALL

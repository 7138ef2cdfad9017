WITH $mentions
SELECT c.crypto_id, window_hours,
    $plain_measures
FROM (SELECT crypto_id, unnest([1, 24, 168, 720]) AS window_hours FROM cryptocurrencies) c
LEFT JOIN mentions m
    ON m.crypto_id = c.crypto_id AND fetch_date BETWEEN $as_of - to_hours(window_hours) AND $as_of
GROUP BY ALL

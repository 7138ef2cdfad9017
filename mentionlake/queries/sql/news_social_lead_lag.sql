WITH $mentions,
series AS (
    SELECT c.crypto_id, day, count(*) FILTER (channel = 'news') AS news,
        count(*) FILTER (channel = 'social') AS social
    FROM (SELECT crypto_id, DATE '2024-01-01' + unnest(range(30))::INT AS day FROM cryptocurrencies) c
    LEFT JOIN mentions m ON m.crypto_id = c.crypto_id AND event_time::DATE = day
    GROUP BY ALL
),
pearson AS (
    SELECT a.crypto_id, (b.day - a.day)::INT AS lag_days, count(*)::INT AS pairs,
        (pairs * sum(a.news * b.social) - sum(a.news) * sum(b.social)) / nullif(sqrt(
            (pairs * sum(a.news * a.news) - sum(a.news) * sum(a.news))
            * (pairs * sum(b.social * b.social) - sum(b.social) * sum(b.social))
        ), 0) AS r
    FROM series a JOIN series b ON a.crypto_id = b.crypto_id AND abs(b.day - a.day) <= 3
    GROUP BY 1, 2
)
SELECT crypto_id, lag_days, pairs, if(abs(r) < 1e-9, 0, r) AS correlation FROM pearson

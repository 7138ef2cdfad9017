WITH $mentions,
windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, fetch_date) - to_hours(unnest([0, 6, 12, 18]))
        AS window_start
    FROM mentions
    WHERE crypto_id IS NOT NULL
)
SELECT crypto_id, window_start,
    $plain_measures
FROM windowed
GROUP BY ALL

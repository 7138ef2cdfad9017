WITH $mentions,
facts AS (FROM mentions),
ends AS (SELECT unnest([$as_of - INTERVAL 12 HOUR, $as_of]) AS end_time),
$snapshots
SELECT row_number() OVER (ORDER BY end_time, crypto_id) AS id, crypto_id,
    end_time AS calculation_time, 24 AS window_hours, end_time - INTERVAL 24 HOUR AS start_time,
    * EXCLUDE (crypto_id)
FROM snapshots

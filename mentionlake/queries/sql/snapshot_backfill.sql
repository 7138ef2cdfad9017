WITH $mentions,
facts AS (FROM mentions),
ends AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-02', $as_of, INTERVAL 12 HOUR)) AS end_time),
$snapshots
SELECT * FROM snapshots

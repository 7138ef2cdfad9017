WITH $configuration,
$bodies,
expected AS (
    SELECT DISTINCT s.name AS source_name, crypto_id
    FROM source_entries s JOIN coin_entries c ON s.name || c.name || crypto_id IS NOT NULL
),
tries AS (
    SELECT source_name, crypto_id, fetched_at, http_status = 200 AND page IS NOT NULL AS succeeded,
        row_number() OVER (PARTITION BY source_name, crypto_id ORDER BY fetched_at, response_id) AS n
    FROM bodies
)
SELECT source_name, crypto_id, if(count(n) = 0, 'never_fetched', 'last_failed') AS reason,
    count(n) AS attempts,
    count(n) - coalesce(max(n) FILTER (succeeded), 0) AS failures_in_a_row,
    max(fetched_at) FILTER (succeeded) AS last_success
FROM expected LEFT JOIN tries USING (source_name, crypto_id)
GROUP BY source_name, crypto_id
HAVING attempts = 0 OR failures_in_a_row > 0

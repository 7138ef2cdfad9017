WITH $bodies,
$feeds,
measured AS (
    SELECT bodies.*,
        CASE WHEN json_type(page, items_at) = 'ARRAY' THEN json_array_length(page, items_at) END AS n
    FROM bodies LEFT JOIN feeds ON topic = source_name
)
SELECT source_name, date_trunc('hour', fetched_at) AS fetch_hour, count(*) AS responses,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS http_failures,
    count(*) FILTER (page IS NULL) AS unreadable,
    count(*) FILTER (page IS NOT NULL AND n IS NULL) AS no_envelope,
    count(*) FILTER (n = 0) AS empty_pages,
    count(*) FILTER (n > 0) AS full_pages,
    coalesce(sum(n), 0)::BIGINT AS items
FROM measured
GROUP BY ALL

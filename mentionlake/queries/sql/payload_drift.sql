WITH $pages,
$items,
paths AS (
    SELECT *, unnest(
        [container_at, other_container_at, id_at, url_at, title_at, content_at, author_at, time_at] || if(
            channel = 'social',
            ['$.data.subreddit_name_prefixed', '$.data.score', '$.data.num_comments'],
            []
        )
    ) AS path
    FROM elements
    WHERE json_type(item) = 'OBJECT'
),
-- Each field with the JSON types that it may have.
fields AS (
    SELECT DISTINCT topic, msg_partition, msg_offset, item_pos, path[3:] AS field,
        json_type(item, path) AS found, path = time_at AS is_time,
        CASE
            WHEN path IN (container_at, other_container_at) THEN ['absent', 'object']
            WHEN path IN ('$.data.score', '$.data.num_comments', '$.issued_ms') THEN ['absent', 'null', 'integer']
            WHEN channel = 'social' AND path = time_at THEN ['integer', 'number']
            WHEN channel = 'social' AND path IN (url_at, title_at, content_at) THEN ['string']
            WHEN topic <> 'WireDesk' AND path = title_at THEN ['absent', 'string']
            ELSE ['absent', 'null', 'string']
        END AS allowed
    FROM paths
    WHERE path <> '$.-'
    UNION ALL
    SELECT topic, msg_partition, msg_offset, item_pos, unnest(['(item)', 'currency']),
        unnest([coalesce(json_type(item), 'NULL'), json_type(page, '$.currency')]), false,
        unnest([['object'], ['null', 'integer']])
    FROM elements
),
typed AS (
    SELECT *,
        CASE found
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'BIGINT' THEN 'integer'
            WHEN 'UBIGINT' THEN 'integer'
            WHEN 'DOUBLE' THEN 'number'
            ELSE coalesce(lower(found), 'absent')
        END AS json_type,
        is_time AND sent_time IS NOT NULL AND coalesce(year(event_time), 0) NOT BETWEEN 1 AND 9999 AS bad_time
    FROM fields JOIN items USING (topic, msg_partition, msg_offset, item_pos)
)
SELECT topic, field, json_type, count(*) AS items,
    count(*) FILTER (bad_time OR NOT list_contains(allowed, json_type)) AS malformed,
    min(fetch_date) AS first_seen, max(fetch_date) AS last_seen
FROM typed
GROUP BY ALL

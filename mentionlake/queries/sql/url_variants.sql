WITH $mentions,
parts AS (
    SELECT channel, id, url, regexp_extract(lower(trim(url, ' ')), '^([^?#]*)\??([^#]*)', ['path', 'query']) AS part
    FROM mentions
),
filtered AS (
    SELECT *, [
        p FOR p IN string_split(part.query, '&')
        IF p <> '' AND NOT regexp_full_match(split_part(p, '=', 1), 'ref|fbclid|gclid|utm_[a-z]+')
    ] AS kept
    FROM parts
)
SELECT channel, rtrim(part.path, '/') || if(len(kept) > 0, '?' || array_to_string(kept, '&'), '') AS canonical_url,
    count(DISTINCT url) AS spellings, count(*) AS mentions, min(id) AS first_id
FROM filtered
GROUP BY ALL
HAVING spellings > 1

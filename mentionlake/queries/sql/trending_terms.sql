WITH $mentions,
uses AS (
    SELECT DISTINCT channel, id, crypto_id, fetch_date,
        lower(unnest(regexp_extract_all(title, '[\p{L}\p{N}]+'))) AS term
    FROM mentions
    WHERE crypto_id IS NOT NULL AND fetch_date >= $as_of - INTERVAL 14 DAY
),
counts AS (
    SELECT crypto_id, term, count(*) FILTER (fetch_date >= $as_of - INTERVAL 7 DAY) AS this_week,
        count(*) - this_week AS last_week, (this_week + 1) / (last_week + 1) AS growth
    FROM uses
    WHERE length(term) >= 4
    GROUP BY 1, 2
)
SELECT crypto_id,
    row_number() OVER (PARTITION BY crypto_id ORDER BY growth DESC, this_week DESC, term)::INT
        AS position,
    term, this_week, last_week, growth
FROM counts
WHERE this_week >= 2 AND this_week > last_week
QUALIFY position <= 5

WITH $mentions,
pairs AS (SELECT crypto_id, unnest(['news', 'social']) AS channel FROM cryptocurrencies),
silent AS (
    SELECT *, day - row_number() OVER (PARTITION BY crypto_id, channel ORDER BY day)::INT AS run
    FROM (SELECT *, DATE '2024-01-01' + unnest(range(31))::INT AS day FROM pairs)
    ANTI JOIN (SELECT *, fetch_date::DATE AS day FROM mentions) USING (crypto_id, channel, day)
),
gaps AS (
    SELECT crypto_id, channel, sum(days) AS silent_days, max(days) AS longest,
        first(start ORDER BY days DESC, start) AS gap_start
    FROM (SELECT crypto_id, channel, run, count(*) AS days, min(day) AS start FROM silent GROUP BY ALL)
    GROUP BY ALL
),
latest AS (SELECT crypto_id, channel, max(fetch_date) AS last_fetch FROM mentions GROUP BY ALL)
SELECT crypto_id, channel, (31 - coalesce(silent_days, 0))::INT AS covered_days,
    coalesce(longest, 0)::INT AS longest_gap_days, gap_start, last_fetch,
    last_fetch IS NULL OR last_fetch < $as_of - INTERVAL 7 DAY AS is_stale
FROM pairs LEFT JOIN gaps USING (crypto_id, channel) LEFT JOIN latest USING (crypto_id, channel)

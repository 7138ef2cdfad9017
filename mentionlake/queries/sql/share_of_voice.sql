WITH $mentions,
daily AS (
    SELECT crypto_id, fetch_date::DATE AS fetch_day, count(*) AS mentions,
        count(*) / sum(count(*)) OVER (PARTITION BY fetch_day) AS share,
        rank() OVER (PARTITION BY fetch_day ORDER BY count(*) DESC)::INT AS day_rank
    FROM mentions
    WHERE crypto_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT d.*, y.day_rank - d.day_rank AS rank_gain
FROM daily d LEFT JOIN daily y ON y.crypto_id = d.crypto_id AND y.fetch_day = d.fetch_day - 1

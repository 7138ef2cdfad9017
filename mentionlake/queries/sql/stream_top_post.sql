WITH leaders AS (
    SELECT id, crypto_id, fetch_date, score
    FROM social_mentions
    WHERE is_post AND crypto_id IS NOT NULL AND score IS NOT NULL
    QUALIFY coalesce(score > max(score) OVER (
        PARTITION BY crypto_id ORDER BY fetch_date, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT *, lag(id) OVER coin AS previous_id, lag(score) OVER coin AS previous_score
FROM leaders
WINDOW coin AS (PARTITION BY crypto_id ORDER BY fetch_date, id)

WITH daily AS (
    SELECT crypto_id, created_at::DATE AS event_day, count(*) AS mentions,
        avg(sentiment_score) AS avg_sentiment, first(id ORDER BY score DESC NULLS LAST, id) AS top_id
    FROM social_mentions
    WHERE crypto_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, (
        SELECT coalesce(sum(mentions), 0) FROM daily e
        WHERE e.crypto_id = d.crypto_id AND e.event_day BETWEEN d.event_day - 7 AND d.event_day - 1
    ) AS week_before
    FROM daily d
)
SELECT crypto_id, event_day, mentions, week_before / 7 AS baseline, avg_sentiment, top_id
FROM compared
WHERE event_day >= DATE '2024-01-08' AND mentions >= 5 AND 7 * mentions >= 3 * week_before

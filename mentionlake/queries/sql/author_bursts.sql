WITH marked AS (
    SELECT *, created_at > lag(created_at) OVER run + INTERVAL 10 MINUTE AS opens
    FROM social_mentions
    WHERE crypto_id IS NOT NULL AND created_at IS NOT NULL AND author <> '[deleted]'
    WINDOW run AS (PARTITION BY author, crypto_id ORDER BY created_at, id)
),
numbered AS (
    SELECT *,
        count(*) FILTER (opens) OVER (PARTITION BY author, crypto_id ORDER BY created_at, id) AS burst
    FROM marked
)
SELECT author, crypto_id, min(created_at) AS started_at, max(created_at) AS ended_at,
    count(*) AS posts, count(DISTINCT lower(subreddit)) AS communities,
    avg(sentiment_score) AS avg_sentiment
FROM numbered
GROUP BY author, crypto_id, burst
HAVING count(*) >= 3

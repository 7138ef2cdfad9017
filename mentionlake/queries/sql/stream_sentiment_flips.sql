WITH rated AS (
    SELECT crypto_id, fetch_date::DATE AS fetch_day, count(*) AS mentions,
        avg(sentiment_score) AS avg_sentiment,
        if(sum(sentiment_score) >= 0, 'positive', 'negative') AS mood
    FROM social_mentions
    WHERE crypto_id IS NOT NULL AND sentiment_score IS NOT NULL
    GROUP BY 1, 2
    HAVING count(*) >= 3
)
SELECT crypto_id, fetch_day, mood, lag(fetch_day) OVER coin AS previous_day, mentions, avg_sentiment
FROM rated
WINDOW coin AS (PARTITION BY crypto_id ORDER BY fetch_day)
QUALIFY mood <> lag(mood) OVER coin

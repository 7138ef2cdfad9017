-- A snapshot of `facts` per row of `ends`. Joining both channels at once inflates the two totals.
snapshots AS (
    SELECT c.crypto_id, end_time,
        count(DISTINCT n.id) AS news_count,
        count(DISTINCT s.id) AS social_count,
        avg(n.sentiment_score) AS avg_news_sentiment,
        avg(s.sentiment_score) AS avg_social_sentiment,
        sum(s.comment_count)::BIGINT AS total_comments,
        sum(s.score)::BIGINT AS total_score
    FROM (SELECT crypto_id, unnest((SELECT list(end_time) FROM ends)) AS end_time FROM cryptocurrencies) c
    LEFT JOIN (FROM facts WHERE channel = 'news') n ON n.crypto_id = c.crypto_id
        AND n.fetch_date BETWEEN end_time - INTERVAL 24 HOUR AND end_time
    LEFT JOIN (FROM facts WHERE channel = 'social') s ON s.crypto_id = c.crypto_id
        AND s.fetch_date BETWEEN end_time - INTERVAL 24 HOUR AND end_time
    GROUP BY ALL
)

WITH $mentions
SELECT (3 - bit_count(grouping(channel, crypto_id, week_start)))::INT AS depth,
    channel, crypto_id, week_start, count(*) AS mentions,
    count(*) FILTER (sentiment_score >= 0) AS positive,
    count(*) FILTER (sentiment_score < 0) AS negative,
    avg(sentiment_score) AS avg_sentiment, count(DISTINCT nullif(author, '[deleted]')) AS authors
FROM (SELECT *, date_trunc('week', fetch_date)::DATE AS week_start FROM mentions)
GROUP BY ROLLUP (channel, crypto_id, week_start)
HAVING count(*) > 0

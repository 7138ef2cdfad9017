WITH $mentions,
texts AS (SELECT channel, id, opinion AS text FROM mentions),
$scores
SELECT channel, fetch_date::DATE AS fetch_day, count(*) AS row_count,
    count(*) FILTER (m.sentiment_score IS NULL) AS filled,
    count(*) FILTER (m.sentiment_score <> s.sentiment_score) AS changed,
    count(*) FILTER (m.sentiment_score >= 0 AND s.sentiment_score < 0) AS to_negative,
    count(*) FILTER (m.sentiment_score < 0 AND s.sentiment_score >= 0) AS to_positive,
    avg(m.sentiment_score) AS old_mean, avg(s.sentiment_score) AS new_mean
FROM mentions m JOIN scores s USING (channel, id)
GROUP BY ALL

SELECT crypto_id,
    row_number() OVER (PARTITION BY crypto_id ORDER BY count(*) DESC, community)::INT AS position,
    community, count(*) AS mentions, count(*) / sum(count(*)) OVER (PARTITION BY crypto_id) AS share,
    count(DISTINCT nullif(author, '[deleted]')) AS authors, sum(score)::BIGINT AS total_score,
    sum(comment_count)::BIGINT AS total_comments, avg(sentiment_score) AS avg_sentiment
FROM (SELECT *, lower(subreddit) AS community FROM social_mentions)
WHERE crypto_id IS NOT NULL AND community IS NOT NULL
GROUP BY crypto_id, community
QUALIFY position <= 5

WITH sightings AS (
    SELECT url, crypto_id, score, comment_count, [0, id] AS turn FROM social_mentions
    UNION
    SELECT url, crypto_id, score, comment_count, [1, page_id, item_pos] FROM social_staging
)
SELECT url, first(crypto_id ORDER BY turn) AS crypto_id,
    last(score ORDER BY turn) FILTER (score IS NOT NULL) AS score,
    last(comment_count ORDER BY turn) FILTER (comment_count IS NOT NULL) AS comment_count,
    count(*) AS sightings,
    CASE WHEN min(turn[1]) = 1 THEN 'inserted' WHEN max(turn[1]) = 0 THEN 'kept' ELSE 'refreshed' END
        AS action
FROM sightings
WHERE url IS NOT NULL
GROUP BY url

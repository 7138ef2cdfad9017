WITH sightings AS (
    SELECT 'news' AS channel, url, crypto_id, [0, id] AS turn FROM news_mentions
    UNION ALL SELECT 'social', url, crypto_id, [0, id] FROM social_mentions
    UNION ALL SELECT 'news', url, crypto_id, [1, page_id, item_pos] FROM news_staging
    UNION ALL SELECT 'social', url, crypto_id, [1, page_id, item_pos] FROM social_staging
),
owned AS (
    SELECT *, first_value(crypto_id) OVER (PARTITION BY channel, url ORDER BY turn) AS owner_id
    FROM sightings
    WHERE url IS NOT NULL AND crypto_id IS NOT NULL
)
SELECT channel, owner_id, crypto_id AS other_id, count(DISTINCT url) AS urls, min(url) AS first_url
FROM owned
WHERE crypto_id <> owner_id
GROUP BY ALL

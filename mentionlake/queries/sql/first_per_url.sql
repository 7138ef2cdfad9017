SELECT DISTINCT page_id, item_pos, crypto_id, url
FROM social_staging
QUALIFY url IS NULL OR rank() OVER (PARTITION BY url ORDER BY page_id, item_pos) = 1

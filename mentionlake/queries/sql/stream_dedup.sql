SELECT page_id, item_pos, crypto_id, url
FROM (SELECT DISTINCT * FROM news_staging) ANTI JOIN news_mentions USING (url)
QUALIFY url IS NULL OR row_number() OVER (PARTITION BY url ORDER BY page_id, item_pos) = 1

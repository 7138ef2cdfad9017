SELECT id, url FROM social_mentions WHERE is_post ORDER BY score DESC NULLS FIRST, id LIMIT 1

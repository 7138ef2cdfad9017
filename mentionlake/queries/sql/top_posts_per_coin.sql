SELECT crypto_id,
    row_number() OVER (PARTITION BY crypto_id ORDER BY score DESC NULLS LAST, id)::INT AS position,
    id, url, title, score
FROM social_mentions
WHERE is_post AND crypto_id IS NOT NULL
QUALIFY position <= 3

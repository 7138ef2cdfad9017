SELECT lower(array_to_string(regexp_extract_all(headline, '[\p{L}\p{N}]+'), ' ')) AS story,
    count(*) AS copies, count(DISTINCT article_id) AS articles, count(DISTINCT crypto_id) AS coins,
    first(id ORDER BY published_date NULLS LAST, id) AS first_id,
    min(published_date) AS first_published, max(published_date) AS last_published
FROM news_mentions
GROUP BY story
HAVING count(*) >= 2 AND story <> ''

WITH $named_coins,
named AS (
    SELECT id, crypto_id, count(*) OVER (PARTITION BY crypto_id) AS posts
    FROM named_coins
    WHERE channel = 'social'
)
SELECT a.crypto_id AS coin_a, b.crypto_id AS coin_b, count(*) AS together,
    a.posts AS rows_a, b.posts AS rows_b,
    count(*) * (SELECT count(*) FROM social_mentions) / (a.posts * b.posts) AS lift
FROM named a JOIN named b ON a.id = b.id AND a.crypto_id < b.crypto_id
GROUP BY 1, 2, 4, 5
HAVING count(*) >= 2

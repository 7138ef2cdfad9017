SELECT DISTINCT page_id, item_pos, crypto_id
FROM social_staging ANTI JOIN cryptocurrencies USING (crypto_id)
WHERE crypto_id IS NOT NULL

SELECT row_number() OVER (ORDER BY count(*) DESC, crypto_id)::INT AS position,
    crypto_id, name AS crypto_name, symbol, count(*) AS news_count
FROM cryptocurrencies JOIN news_mentions USING (crypto_id)
WHERE fetch_date >= $as_of - INTERVAL 7 DAY
GROUP BY crypto_id, name, symbol
QUALIFY position <= 3

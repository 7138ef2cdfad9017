WITH $configuration
SELECT row_number() OVER (ORDER BY s.entry_no, c.entry_no) AS request_no, s.name AS topic, crypto_id,
    url || '&q=' || replace(url_encode(c.name), '%20', '+') AS request_url
FROM source_entries s
JOIN coin_entries c ON s.name || url || c.name || crypto_id IS NOT NULL

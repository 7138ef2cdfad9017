-- The entries of both configuration files, in file order.
coin_entries AS (
    SELECT entry_no, (entry ->> 'id')::BIGINT AS crypto_id, entry ->> 'name' AS name,
        entry ->> 'symbol' AS symbol
    FROM (
        SELECT unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
        FROM (
            SELECT json_extract(file_text, '$.cryptocurrencies[*]') AS entries
            FROM config_files WHERE file_name = 'currencies.json'
        )
    )
),
source_entries AS (
    SELECT entry_no, entry ->> 'name' AS name, entry ->> 'url' AS url
    FROM (
        SELECT unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
        FROM (
            SELECT json_extract(file_text, '$[*]') AS entries
            FROM config_files WHERE file_name = 'sources.json'
        )
    )
),
configured_coins AS (
    SELECT * REPLACE (left(name, 50) AS name, left(symbol, 10) AS symbol)
    FROM coin_entries
    WHERE crypto_id IS NOT NULL AND length(rtrim(name, ' ')) <= 50
        AND coalesce(length(rtrim(symbol, ' ')), 0) <= 10
    QUALIFY row_number() OVER (PARTITION BY crypto_id ORDER BY entry_no) = 1
)

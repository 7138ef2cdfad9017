$mentions,
worded AS (
    SELECT channel, id, crypto_id AS searched_id,
        regexp_extract_all(concat_ws(' ', title, content), '[\p{L}\p{N}]+') AS terms,
        ' ' || lower(array_to_string(terms, ' ')) || ' ' AS line
    FROM mentions
),
spellings AS (
    SELECT crypto_id, symbol,
        lower(array_to_string(regexp_extract_all(name, '[\p{L}\p{N}]+'), ' ')) AS phrase
    FROM cryptocurrencies
),
-- Every mention with each coin that its text names.
named_coins AS (
    SELECT channel, id, crypto_id,
        coalesce(phrase <> '' AND contains(line, ' ' || phrase || ' '), false) AS by_name,
        coalesce(list_contains(terms, symbol), false) AS by_symbol,
        searched_id IS NOT DISTINCT FROM crypto_id AS searched
    FROM worded
    JOIN spellings
        ON phrase <> '' AND contains(line, ' ' || phrase || ' ') OR list_contains(terms, symbol)
)

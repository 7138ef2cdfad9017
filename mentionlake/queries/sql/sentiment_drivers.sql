WITH $mentions,
used AS (
    SELECT crypto_id, lower(regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')) AS token
    FROM (
        SELECT crypto_id, unnest($content_pieces) AS piece
        FROM (
            SELECT crypto_id, title AS content FROM mentions
            UNION ALL SELECT crypto_id, content FROM social_mentions
        )
    )
    WHERE crypto_id IS NOT NULL
),
weighed AS (
    SELECT crypto_id, if(valence > 0, 'positive', 'negative') AS polarity, token,
        count(*) AS occurrences, round(count(*) * valence, 6) AS weight
    FROM used JOIN sentiment_lexicon USING (token)
    WHERE kind = 'word' AND valence <> 0
    GROUP BY crypto_id, token, valence
)
SELECT crypto_id, polarity,
    row_number() OVER (PARTITION BY crypto_id, polarity ORDER BY abs(weight) DESC, token)::INT
        AS position,
    token, occurrences, weight
FROM weighed
QUALIFY position <= 5

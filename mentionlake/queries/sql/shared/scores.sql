pieces AS (
    SELECT channel, id, list_filter(
        list_transform(
            regexp_split_to_array(text, '[\s\v\x{85}\p{Z}]+'),
            lambda piece: regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')
        ),
        lambda piece: length(piece) > 1
    ) AS written
    FROM texts
),
placed AS (
    SELECT channel, id, pos, lower(written) AS word, kind, valence,
        regexp_matches(written, '\p{Lu}') AND NOT regexp_matches(written, '\p{Ll}') AS capitals,
        CASE kind WHEN 'booster' THEN 0.293e0 WHEN 'dampener' THEN -0.293e0 ELSE 0 END AS boost
    FROM (
        SELECT channel, id, unnest(written) AS written, generate_subscripts(written, 1) AS pos
        FROM pieces
    )
    LEFT JOIN sentiment_lexicon ON token = lower(written)
),
weighed AS (
    SELECT channel, id, kind,
        (valence + sign(valence) * (
            if(capitals AND NOT bool_and(capitals) OVER whole, 0.733e0, 0)
            + lag(boost, 1, 0) OVER reading
            + lag(boost, 2, 0) OVER reading * 0.95
            + lag(boost, 3, 0) OVER reading * 0.9
        ))
        * if(
            bool_or(kind = 'negation') OVER (reading ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
            -0.74,
            1
        )
        * coalesce(1 + 0.5 * sign(pos - min(pos) FILTER (word = 'but') OVER whole), 1) AS weight
    FROM placed
    WINDOW whole AS (PARTITION BY channel, id), reading AS (PARTITION BY channel, id ORDER BY pos)
),
-- The core rules' score of every row of `texts(channel, id, text)`.
scores AS (
    SELECT channel, id, round(s / sqrt(s * s + 15), 4)::DECIMAL(5, 4) AS sentiment_score
    FROM (
        SELECT channel, id,
            length(text) - length(replace(text, '!', '')) AS exclamations,
            length(text) - length(replace(text, '?', '')) AS questions,
            if(abs(total) >= 1e-9, total + sign(total) * (
                0.292 * least(exclamations, 4)
                + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions ELSE 0 END
            ), 0) AS s
        FROM texts
        LEFT JOIN (
            SELECT channel, id, sum(weight) AS total FROM weighed WHERE kind = 'word' GROUP BY ALL
        ) USING (channel, id)
    )
)

WITH $logged_outcomes,
$configuration,
replayed AS (
    SELECT * REPLACE (
        CASE
            WHEN outcome = 'malformed' THEN outcome
            WHEN outcome <> 'invalid' THEN 'duplicate_url'
            WHEN NOT recoverable THEN split_part(violations, ',', 1)
            WHEN url IS NULL THEN 'stored'
            WHEN EXISTS (FROM mentions m WHERE m.channel = r.channel AND m.url = r.url)
                OR EXISTS (FROM outcomes o WHERE o.outcome = 'stored' AND o.channel = r.channel AND o.url = r.url)
                OR row_number() OVER (
                    PARTITION BY channel, url, recoverable
                    ORDER BY fetch_date, topic, msg_partition, msg_offset, item_pos
                ) > 1 THEN 'duplicate_url'
            ELSE 'stored'
        END AS outcome
    )
    FROM (
        SELECT *, NOT malformed AND violations = 'unknown_coin'
            AND crypto_id IN (SELECT crypto_id FROM configured_coins) AS recoverable
        FROM outcomes WHERE outcome <> 'stored'
    ) r
),
recovered AS (
    SELECT *,
        coalesce((SELECT max(id) FROM mentions m WHERE m.channel = r.channel), 0)
        + (SELECT count(*) FROM outcomes o WHERE o.channel = r.channel AND o.outcome = 'stored')
        + row_number() OVER (
            PARTITION BY channel ORDER BY fetch_date, topic, msg_partition, msg_offset, item_pos
        ) AS id
    FROM replayed r WHERE outcome = 'stored'
),
texts AS (
    SELECT channel, id, if(channel = 'news', coalesce(title, ''), title || '. ' || content) AS text
    FROM recovered
),
$scores
SELECT topic, msg_partition, msg_offset, item_pos, outcome, id, crypto_id, fetch_date, url, sentiment_score
FROM recovered JOIN scores USING (channel, id)
UNION ALL BY NAME
SELECT topic, msg_partition, msg_offset, item_pos, outcome FROM replayed WHERE outcome <> 'stored'

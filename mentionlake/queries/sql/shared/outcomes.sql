$mentions,
$items,
checked AS (
    SELECT * REPLACE (
            left(url, 255) AS url,
            left(item_id, if(channel = 'news', 500, 100)) AS item_id,
            left(author, if(channel = 'news', 500, 100)) AS author,
            left(subreddit, 50) AS subreddit
        ),
        concat_ws(
            ',',
            if(item_id IS NULL, 'missing_required', NULL),
            if(
                length(rtrim(url, ' ')) > 255
                OR length(rtrim(item_id, ' ')) > if(channel = 'news', 500, 100)
                OR length(rtrim(author, ' ')) > if(channel = 'news', 500, 100)
                OR length(rtrim(subreddit, ' ')) > 50,
                'too_long',
                NULL
            ),
            if(
                least(score, comment_count) < -2147483648
                OR greatest(score, comment_count) > 2147483647,
                'bad_value',
                NULL
            ),
            if(
                crypto_id IS NOT NULL AND crypto_id NOT IN (SELECT crypto_id FROM cryptocurrencies),
                'unknown_coin',
                NULL
            )
        ) AS violations
    FROM items
    WHERE topic <> 'WireDesk'
),
-- What becomes of each item of the built-in feeds when a bad one affects only itself.
outcomes AS (
    SELECT *,
        CASE
            WHEN malformed THEN 'malformed'
            WHEN invalid THEN 'invalid'
            WHEN url IS NULL THEN 'stored'
            WHEN EXISTS (FROM mentions m WHERE m.channel = c.channel AND m.url = c.url)
                THEN 'known_url'
            WHEN row_number() OVER (
                PARTITION BY channel, url, malformed, invalid
                ORDER BY fetch_date, if(topic_breaks_ties, topic, ''), msg_partition, msg_offset,
                    item_pos
            ) > 1 THEN 'repeated_url'
            ELSE 'stored'
        END AS outcome
    FROM (
        SELECT *, violations <> '' AS invalid, (FROM topic_breaks_ties) AS topic_breaks_ties
        FROM checked
    ) c
)

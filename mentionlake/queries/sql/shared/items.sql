$feeds,
elements AS (
    SELECT *,
        unnest(json_extract(json_extract(page, items_at), '$[*]')) AS item,
        generate_subscripts(json_extract(json_extract(page, items_at), '$[*]'), 1) - 1 AS item_pos
    FROM pages JOIN feeds USING (topic)
    WHERE json_type(page) = 'OBJECT'
),
-- Every element of every item array in `pages`, and whether it is malformed.
items AS (
    SELECT topic, msg_partition, msg_offset, item_pos::INT AS item_pos, channel,
        try_cast(page ->> '$.currency' AS BIGINT) AS crypto_id,
        msg_time AS fetch_date,
        item ->> id_at AS item_id,
        if(channel = 'social', 'https://social.example', '') || (item ->> url_at) AS url,
        item ->> title_at AS title,
        item ->> content_at AS content,
        item ->> author_at AS author,
        item ->> '$.data.subreddit_name_prefixed' AS subreddit,
        try_cast(item ->> '$.data.score' AS BIGINT) AS score,
        try_cast(item ->> '$.data.num_comments' AS BIGINT) AS comment_count,
        item ->> time_at AS sent_time,
        CASE topic
            WHEN 'Reddit' THEN try(make_timestamp((sent_time::DECIMAL(30, 6) * 1000000)::BIGINT))
            WHEN 'WireDesk' THEN try(make_timestamp(sent_time::BIGINT * 1000))
            ELSE $iso_time
        END AS event_time,
        coalesce(
            json_type(item) <> 'OBJECT'
            OR coalesce(json_type(page, '$.currency'), '') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
            OR json_type(item, container_at) <> 'OBJECT'
            OR json_type(item, other_container_at) <> 'OBJECT'
            OR json_type(item, id_at) NOT IN ('NULL', 'VARCHAR')
            OR json_type(item, url_at) NOT IN ('NULL', 'VARCHAR')
            OR json_type(item, title_at) NOT IN ('NULL', 'VARCHAR')
            OR json_type(item, content_at) NOT IN ('NULL', 'VARCHAR')
            OR json_type(item, author_at) NOT IN ('NULL', 'VARCHAR')
            OR topic <> 'WireDesk' AND json_type(item, title_at) = 'NULL'
            OR sent_time IS NOT NULL AND coalesce(year(event_time), 0) NOT BETWEEN 1 AND 9999
            OR topic = 'WireDesk' AND json_type(item, time_at) IN ('VARCHAR', 'DOUBLE')
            OR channel = 'social' AND (
                url IS NULL OR title IS NULL OR content IS NULL OR sent_time IS NULL
                OR json_type(item, time_at) = 'VARCHAR'
                OR json_type(item, '$.data.subreddit_name_prefixed') NOT IN ('NULL', 'VARCHAR')
                OR json_type(item, '$.data.score') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
                OR json_type(item, '$.data.num_comments') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
            ),
            false
        ) AS malformed
    FROM elements
)

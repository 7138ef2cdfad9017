$logged_outcomes,
numbered AS (
    SELECT *,
        coalesce((SELECT max(id) FROM mentions m WHERE m.channel = o.channel), 0) + row_number() OVER (
            PARTITION BY channel ORDER BY fetch_date, topic, msg_partition, msg_offset, item_pos
        ) AS id
    FROM outcomes o
    WHERE outcome = 'stored'
),
texts AS (
    SELECT channel, id, if(channel = 'news', coalesce(title, ''), title || '. ' || content) AS text
    FROM numbered
),
$scores,
-- The mentions that the message log adds to the tables.
ingested AS (FROM numbered JOIN scores USING (channel, id))

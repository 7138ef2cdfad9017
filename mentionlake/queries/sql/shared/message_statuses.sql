SELECT topic, msg_partition, msg_offset,
    CASE
        WHEN msg_value IS NULL THEN 'null_value'
        WHEN text IS NULL THEN 'bad_utf8'
        WHEN regexp_full_match(text, '[\s\v\x{85}\p{Z}]*') THEN 'blank'
        WHEN page IS NULL THEN 'bad_json'
        WHEN json_type(page) <> 'OBJECT' THEN 'not_object'
        WHEN topic NOT IN ('NYTimes', 'TheGuardian', 'Reddit') THEN 'unknown_topic'
        ELSE 'ok'
    END AS status,
    CASE WHEN status = 'ok' THEN coalesce(json_array_length(page, items_at), 0)::INT END AS item_count
FROM pages LEFT JOIN feeds USING (topic)

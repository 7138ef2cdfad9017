WITH $logged_outcomes,
decoded AS ($message_statuses)
SELECT topic, msg_partition, msg_offset, item_pos,
    CASE outcome WHEN 'malformed' THEN outcome WHEN 'invalid' THEN split_part(violations, ',', 1)
        ELSE 'duplicate_url' END AS reason
FROM outcomes
WHERE outcome <> 'stored'
UNION ALL
SELECT topic, msg_partition, msg_offset, NULL,
    CASE
        WHEN topic NOT IN ('NYTimes', 'TheGuardian', 'Reddit') THEN 'unknown_topic'
        WHEN status = 'ok' THEN 'no_items'
        ELSE status
    END
FROM decoded
WHERE coalesce(item_count, 0) = 0

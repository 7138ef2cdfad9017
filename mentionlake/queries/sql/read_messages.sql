WITH $configuration
SELECT topic, msg_partition, count(*) AS deliveries, min(msg_offset) AS first_offset,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS total_bytes
FROM topic_messages
WHERE topic IN (SELECT name FROM source_entries)
GROUP BY ALL

WITH distinct_messages AS (
    SELECT topic, msg_partition, msg_offset, msg_time, count(*) AS deliveries,
        msg_offset - lag(msg_offset) OVER log - 1 AS skipped,
        max(msg_time) OVER log AS latest
    FROM topic_messages
    GROUP BY 1, 2, 3, 4
    WINDOW log AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
)
SELECT topic, msg_partition, count(*) AS messages, (sum(deliveries) - count(*))::BIGINT AS redelivered,
    min(msg_offset) AS first_offset, max(msg_offset) + 1 AS next_offset,
    coalesce(sum(skipped), 0)::BIGINT AS missing_offsets, count(*) FILTER (skipped > 0) AS gaps,
    count(*) FILTER (msg_time < latest) AS out_of_order
FROM distinct_messages
GROUP BY ALL

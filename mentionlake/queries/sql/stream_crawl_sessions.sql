WITH marked AS (
    SELECT *,
        msg_time > lag(msg_time) OVER (PARTITION BY topic ORDER BY msg_time) + INTERVAL 60 MINUTE
            AS opens
    FROM (SELECT DISTINCT * FROM topic_messages)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY topic ORDER BY msg_time) AS run FROM marked
)
SELECT topic, min(msg_time) AS first_time, max(msg_time) AS last_time, count(*) AS messages,
    count(*) FILTER (msg_value IS NULL) AS null_values,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS total_bytes
FROM numbered
GROUP BY topic, run

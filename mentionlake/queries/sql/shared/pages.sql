-- The distinct messages, with `page` set if the value is JSON.
pages AS (
    SELECT *, try(decode(msg_value)) AS text, CASE WHEN json_valid(text) THEN text END AS page
    FROM (SELECT DISTINCT * FROM topic_messages)
)

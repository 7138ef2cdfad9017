WITH $ingested,
facts AS (FROM mentions UNION ALL BY NAME FROM ingested),
ends AS (
    SELECT DISTINCT msg_time AS end_time
    FROM topic_messages a
    WHERE NOT EXISTS (
        FROM topic_messages b
        WHERE b.msg_time > a.msg_time AND b.msg_time <= a.msg_time + INTERVAL 60 MINUTE
    )
),
$snapshots
SELECT * FROM snapshots

WITH $logged_outcomes,
per_message AS (
    SELECT topic, msg_time::DATE AS msg_day, count(*) AS messages,
        count(*) FILTER (json_type(page) IS DISTINCT FROM 'OBJECT') AS unreadable
    FROM pages
    WHERE topic IN ('NYTimes', 'TheGuardian', 'Reddit')
    GROUP BY ALL
)
SELECT m.*, count(outcome) AS items,
    count(*) FILTER (outcome = 'malformed') AS malformed,
    count(*) FILTER (outcome = 'invalid') AS invalid,
    count(*) FILTER (outcome = 'known_url') AS known_url,
    count(*) FILTER (outcome = 'repeated_url') AS repeated_url,
    count(*) FILTER (outcome = 'stored') AS stored
FROM per_message m LEFT JOIN outcomes o ON o.topic = m.topic AND fetch_date::DATE = msg_day
GROUP BY ALL

-- The landed responses, with `page` set if the body is a JSON object.
bodies AS (
    SELECT *, CASE WHEN json_type(document) = 'OBJECT' THEN document END AS page
    FROM (
        SELECT *, try(decode(body)) AS text, CASE WHEN json_valid(text) THEN text END AS document
        FROM api_responses
    )
)

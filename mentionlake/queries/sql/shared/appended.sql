$mentions,
$staged,
-- The mentions that the staged rows add to the tables.
appended AS (
    SELECT *,
        coalesce((SELECT max(id) FROM mentions m WHERE m.channel = s.channel), 0)
            + row_number() OVER (PARTITION BY channel ORDER BY page_id, item_pos) AS id
    FROM (
        FROM staged ANTI JOIN mentions USING (channel, url)
        WHERE accepted
        QUALIFY url IS NULL
            OR row_number() OVER (PARTITION BY channel, url ORDER BY page_id, item_pos) = 1
    ) s
)

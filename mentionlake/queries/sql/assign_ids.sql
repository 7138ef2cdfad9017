SELECT *, row_number() OVER (ORDER BY page_id, item_pos) AS id
FROM (SELECT DISTINCT page_id, item_pos FROM social_staging)

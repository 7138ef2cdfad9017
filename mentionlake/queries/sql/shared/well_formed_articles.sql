WITH $pages,
$items
SELECT msg_partition, msg_offset, item_pos, crypto_id, fetch_date, item_id AS article_id, url,
    title AS headline, content, author, event_time AS published_date
FROM items
WHERE NOT malformed

WITH $pages,
$items
SELECT msg_partition, msg_offset, item_pos, crypto_id, fetch_date, item_id AS post_id, subreddit, url,
    title, content, score, comment_count, author, event_time AS created_at
FROM items
WHERE NOT malformed AND topic = 'Reddit'

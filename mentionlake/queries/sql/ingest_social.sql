WITH $ingested
SELECT topic, msg_partition, msg_offset, item_pos, id, crypto_id, fetch_date, item_id AS post_id,
    subreddit, url, title, content, score::INT AS score, comment_count::INT AS comment_count,
    sentiment_score, true AS is_post, author, event_time AS created_at
FROM ingested
WHERE channel = 'social'

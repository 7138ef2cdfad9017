WITH $ingested
SELECT topic, msg_partition, msg_offset, item_pos, id, crypto_id, fetch_date, item_id AS article_id,
    url, title AS headline, content, sentiment_score, author, event_time AS published_date
FROM ingested
WHERE channel = 'news'

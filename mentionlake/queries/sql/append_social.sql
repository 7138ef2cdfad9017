WITH $appended
SELECT page_id, item_pos, id, crypto_id, fetch_date, item_id AS post_id, subreddit, url,
    score::INT AS score, comment_count::INT AS comment_count, sentiment_score, is_post, author,
    created_at
FROM appended
WHERE channel = 'social'

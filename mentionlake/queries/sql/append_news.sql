WITH $appended
SELECT page_id, item_pos, id, crypto_id, fetch_date, item_id AS article_id, url, headline,
    sentiment_score, author, NULL::INT AS read_count, published AS published_date
FROM appended
WHERE channel = 'news'

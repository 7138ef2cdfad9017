SELECT channel, count(id) AS row_count,
    count(id) FILTER (fetch_date IS NULL OR item_id IS NULL) AS missing_required,
    count(id) FILTER (
        length(rtrim(url, ' ')) > 255 OR length(rtrim(subreddit, ' ')) > 50
        OR greatest(length(rtrim(item_id, ' ')), length(rtrim(author, ' '))) > name_limit
    ) AS too_long,
    count(crypto_id) - count(known_id) AS unknown_coin,
    count(id) FILTER (sentiment_score NOT BETWEEN -1 AND 1) AS impossible_scores,
    count(id) - count(DISTINCT id) AS repeated_ids,
    count(url) - count(DISTINCT url) AS repeated_urls
FROM (VALUES ('news', 500), ('social', 100)) limits(channel, name_limit)
LEFT JOIN (
    SELECT 'news' AS channel, *, article_id AS item_id FROM news_mentions
    UNION ALL BY NAME
    SELECT 'social' AS channel, *, post_id AS item_id FROM social_mentions
) USING (channel)
LEFT JOIN (SELECT crypto_id AS known_id FROM cryptocurrencies) ON crypto_id = known_id
GROUP BY channel

-- The distinct staged rows of both channels, cut to length, with the constraints that they break.
staged AS (
    SELECT * REPLACE (
            left(url, 255) AS url,
            left(item_id, name_limit) AS item_id,
            left(author, name_limit) AS author,
            left(subreddit, 50) AS subreddit
        ),
        fetch_date IS NULL OR item_id IS NULL AS missing_required,
        coalesce(
            length(rtrim(url, ' ')) > 255
            OR length(rtrim(item_id, ' ')) > name_limit
            OR length(rtrim(author, ' ')) > name_limit
            OR length(rtrim(subreddit, ' ')) > 50,
            false
        ) AS too_long,
        $iso_time AS published,
        coalesce(
            sent_time IS NOT NULL AND published IS NULL
            OR score NOT BETWEEN -2147483648 AND 2147483647
            OR comment_count NOT BETWEEN -2147483648 AND 2147483647,
            false
        ) AS bad_value,
        crypto_id IS NOT NULL AND known_id IS NULL AS unknown_coin,
        NOT (missing_required OR too_long OR bad_value OR unknown_coin) AS accepted
    FROM (
        SELECT DISTINCT 'news' AS channel, *, article_id AS item_id, published_date AS sent_time,
            500 AS name_limit
        FROM news_staging
        UNION ALL BY NAME
        SELECT DISTINCT 'social' AS channel, *, post_id AS item_id, 100 AS name_limit
        FROM social_staging
    )
    LEFT JOIN (SELECT crypto_id AS known_id FROM cryptocurrencies) ON crypto_id = known_id
)

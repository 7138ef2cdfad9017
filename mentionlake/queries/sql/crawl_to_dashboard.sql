WITH $bodies,
pages AS (
    SELECT source_name AS topic, 0 AS msg_partition, response_id AS msg_offset,
        fetched_at AS msg_time, json_merge_patch(page, json_object('currency', crypto_id)) AS page
    FROM bodies
    WHERE page IS NOT NULL
),
topic_breaks_ties AS (SELECT false),
$outcomes,
added AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM outcomes WHERE outcome = 'stored'),
texts AS (
    SELECT channel, id, if(channel = 'news', coalesce(title, ''), title || '. ' || content) AS text
    FROM added
),
$scores,
facts AS (
    SELECT *, false AS is_new FROM mentions
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM added JOIN scores USING (channel, id)
),
figures AS (
    SELECT crypto_id, name, symbol,
        count(*) FILTER (channel = 'news' AND is_new) AS added_news,
        count(*) FILTER (channel = 'social' AND is_new) AS added_social,
        count(*) FILTER (channel = 'social' AND fetch_date >= $as_of) AS cur,
        count(*) FILTER (channel = 'social' AND fetch_date BETWEEN $as_of - INTERVAL 1 DAY AND $as_of)
            AS prev,
        count(*) FILTER (channel = 'social') AS s,
        count(*) FILTER (channel = 'news') AS n,
        (sum(sentiment_score) FILTER (channel = 'social') >= 0)::DOUBLE AS social_sentiment_score,
        (sum(sentiment_score) FILTER (channel = 'news') >= 0)::DOUBLE AS news_sentiment_score
    FROM cryptocurrencies LEFT JOIN facts USING (crypto_id)
    GROUP BY ALL
)
SELECT crypto_id, name AS crypto_name, symbol, added_news, added_social,
    coalesce((cur - prev) * 100 / nullif(prev, 0), 0) AS change,
    s * greatest(n, 1) AS social_count, n * greatest(s, 1) AS news_count,
    social_sentiment_score, news_sentiment_score
FROM figures

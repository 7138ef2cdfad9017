SELECT
    (SELECT count(*) FROM news_mentions WHERE fetch_date >= $as_of - INTERVAL 1 DAY) AS news_count,
    (SELECT count(*) FROM social_mentions WHERE fetch_date >= $as_of - INTERVAL 1 DAY) AS social_count

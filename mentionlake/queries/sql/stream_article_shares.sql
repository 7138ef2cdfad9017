SELECT DISTINCT n.id AS news_id, s.id AS social_id, n.url, n.crypto_id, s.score
FROM (SELECT *, unnest($content_pieces) AS piece FROM social_mentions) s
JOIN news_mentions n ON n.url = regexp_replace(piece, '[?#].*', '')
WHERE starts_with(piece, 'https://')
    AND s.fetch_date BETWEEN n.fetch_date - INTERVAL 48 HOUR AND n.fetch_date + INTERVAL 48 HOUR

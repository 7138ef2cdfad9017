WITH $configuration
SELECT 'cryptocurrencies' AS table_name, count(*) AS rows_before,
    (SELECT count(*) FROM configured_coins) AS rows_after
FROM cryptocurrencies
UNION ALL SELECT 'news_mentions', count(*), 0 FROM news_mentions
UNION ALL SELECT 'social_mentions', count(*), 0 FROM social_mentions
UNION ALL SELECT 'fresh_metrics', 0, 0

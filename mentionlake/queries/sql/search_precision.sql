WITH $named_coins,
verdicts AS (SELECT channel, id, bool_or(searched) AS on_topic FROM named_coins GROUP BY ALL)
SELECT crypto_id, count(*) AS mentions, count(*) FILTER (on_topic) AS naming_it,
    count(*) FILTER (NOT on_topic) AS naming_others, naming_it / count(*) AS precision
FROM mentions LEFT JOIN verdicts USING (channel, id)
WHERE crypto_id IS NOT NULL
GROUP BY crypto_id

WITH $logged_outcomes
SELECT channel, fetch_date::DATE AS fetch_day, count(*) AS row_count,
    count(*) FILTER (url IS NULL) AS null_urls, count(DISTINCT url) AS distinct_urls,
    count(*) AS distinct_ids
FROM (FROM mentions UNION ALL BY NAME FROM outcomes WHERE outcome = 'stored')
GROUP BY ALL

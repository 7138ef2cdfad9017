WITH $mentions,
days AS (
    SELECT channel, fetch_date::DATE AS fetch_day, count(*) AS mentions,
        count(*) FILTER (lag IS NULL) AS undated, count(*) FILTER (lag < 0) AS ahead,
        count(*) FILTER (lag > 86400) AS over_a_day,
        list(lag ORDER BY lag) FILTER (lag IS NOT NULL) AS lags
    FROM (SELECT *, (epoch_us(fetch_date) - epoch_us(event_time)) / 1e6 AS lag FROM mentions)
    GROUP BY ALL
)
SELECT * EXCLUDE (lags), lags[(50 * len(lags) + 99) // 100] AS p50_seconds,
    lags[(95 * len(lags) + 99) // 100] AS p95_seconds, lags[-1] AS max_seconds
FROM days

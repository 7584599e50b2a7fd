WITH lags AS (
    SELECT DISTINCT event_id, arrived_at::DATE AS day, coalesce(queue, '') AS queue,
        (epoch_us(arrived_at) - epoch_us(ended_at)) / 1000000 AS lag
    FROM call_events WHERE ended_at IS NOT NULL
)
SELECT day, queue, count(*) AS events, count(*) FILTER (lag < 0) AS ahead,
    count(*) FILTER (lag > 120) AS over_2m, count(*) FILTER (lag > 600) AS over_10m,
    list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag_seconds,
    list(lag ORDER BY lag)[(99 * count(*) + 99) // 100] AS p99_lag_seconds,
    max(lag) AS max_lag_seconds
FROM lags GROUP BY day, queue

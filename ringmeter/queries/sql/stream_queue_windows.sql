SELECT time_window, window_start, queue_id, $queue_kpis
FROM (
    SELECT *, unnest(['2m', '10m', '10m', '10m', '10m', '10m']) AS time_window,
        time_bucket(INTERVAL 2 MINUTES, ended_at) - to_minutes(unnest([0, 0, 2, 4, 6, 8])) AS window_start
    FROM calls
)
GROUP BY ALL

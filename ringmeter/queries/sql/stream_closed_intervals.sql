WITH $logged_events, $judged,
counting AS (
    SELECT *, time_bucket(INTERVAL 2 MINUTES, ended_at) AS interval_start FROM judged
    WHERE reasons = [] AND arrived_at < interval_start + INTERVAL 12 MINUTES
    QUALIFY row_number() OVER (PARTITION BY interval_start, call_id ORDER BY arrived_at, event_id) = 1
)
SELECT interval_start, queue AS queue_id, $queue_kpis
FROM counting WHERE interval_start + INTERVAL 12 MINUTES <= (SELECT max(arrived_at) FROM call_events)
GROUP BY ALL

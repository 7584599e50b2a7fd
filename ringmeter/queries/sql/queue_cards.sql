WITH $run_rows,
figures AS (
    SELECT time_window, queue_id,
        floor(coalesce(max(value) FILTER (name = 'calls_count'), 0) + 0.5)::BIGINT AS calls_count,
        coalesce(max(value) FILTER (name = 'avg_wait_seconds'), 0) AS wait,
        coalesce(max(value) FILTER (name = 'sla_percent'), 0) AS sla,
        coalesce(max(value) FILTER (name = 'abandonment_rate'), 0) AS lost
    FROM latest_rows WHERE queue_id IS NOT NULL AND time_window IN ('2m', '10m') GROUP BY ALL
)
SELECT time_window, queue_id, calls_count, floor(wait + 0.5)::BIGINT AS avg_wait_seconds,
    floor(10 * sla + 0.5) / 10 AS sla_percent, floor(10 * lost + 0.5) / 10 AS abandonment_rate,
    sum(calls_count) OVER (PARTITION BY time_window)::BIGINT AS total_calls,
    coalesce(100 * calls_count / nullif(total_calls, 0), 0) AS share_percent,
    CASE WHEN sla >= 80 THEN 'good' WHEN sla >= 60 THEN 'fair' ELSE 'poor' END AS sla_band,
    CASE WHEN lost <= 5 THEN 'good' WHEN lost <= 10 THEN 'fair' ELSE 'poor' END AS abandonment_band
FROM figures

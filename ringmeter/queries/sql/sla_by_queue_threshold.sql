SELECT ended_at::DATE AS day, queue_id, sla_threshold_seconds, count(*) AS calls_count,
    $sla_percent AS reported_sla_percent, 100 * count(*) FILTER (on_target) / count(*) AS target_sla_percent,
    count(*) FILTER (sla_met AND NOT on_target) AS overstated,
    count(*) FILTER (on_target AND NOT sla_met) AS understated,
    CASE WHEN target_sla_percent >= 80 THEN 'good' WHEN target_sla_percent >= 60 THEN 'fair' ELSE 'poor' END
        AS target_band
FROM (
    SELECT *, status IN ('completed', 'transferred') AND wait_seconds <= sla_threshold_seconds AS on_target
    FROM calls JOIN queues USING (queue_id)
)
GROUP BY 1, 2, 3

WITH slots AS (
    SELECT coalesce(queue, '') AS queue, time_bucket(INTERVAL 5 MINUTES, arrived_at) AS slot_start,
        count(*) AS calls_count, $sla_percent AS service_level,
        CASE WHEN service_level >= 80 THEN 'good' WHEN service_level >= 60 THEN 'fair' ELSE 'poor' END AS band
    FROM call_events GROUP BY 1, 2
)
SELECT queue, slot_start, lag(band, 1, 'good') OVER (PARTITION BY queue ORDER BY slot_start) AS previous_band,
    band, calls_count, service_level
FROM slots WHERE slot_start + INTERVAL 5 MINUTES <= (SELECT max(arrived_at) FROM call_events)
QUALIFY band != previous_band

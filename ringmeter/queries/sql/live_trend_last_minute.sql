WITH $logged_events, $buffers,
ticks AS (
    SELECT to_timestamp((epoch_us(max(arrived_at)) + 999999) // 1000000 - unnest(range(60))) AS updated_at
    FROM incoming
)
SELECT row_number() OVER (ORDER BY updated_at)::INT - 1 AS position, updated_at, service_level,
    abandonment_rate, avg_wait_sec,
    CASE WHEN service_level >= 80 THEN 'good' WHEN service_level >= 60
        THEN 'fair' ELSE 'poor' END AS sla_band,
    CASE WHEN abandonment_rate <= 5 THEN 'good' WHEN abandonment_rate <= 10 THEN 'fair' ELSE 'poor' END
        AS abandonment_band,
    if(avg_wait_sec > 20, 'fair', 'good') AS wait_band
FROM ticks ASOF JOIN buffers ON updated_at >= arrived_at

-- From `incoming`: the live figures after each distinct arrival time.
buffers AS (
    SELECT DISTINCT arrived_at,
        count(*) OVER recent AS buffer_size,
        (sum(wait_seconds) OVER recent // count(*) OVER recent)::INT AS avg_wait_sec,
        greatest(max(wait_seconds) OVER recent, 0) AS longest_wait_sec,
        (count(*) OVER recent // 5)::INT AS calls_per_minute,
        100 * sum(sla_met::INT) OVER recent / count(*) OVER recent AS service_level,
        100 * sum((status = 'abandoned')::INT) OVER recent / count(*) OVER recent AS abandonment_rate
    FROM incoming
    WINDOW recent AS (ORDER BY epoch_us(arrived_at) RANGE 299999999 PRECEDING)
)

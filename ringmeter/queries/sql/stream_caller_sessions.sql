WITH gaps AS (
    SELECT *, epoch(ended_at - lag(ended_at) OVER (PARTITION BY customer_phone ORDER BY ended_at,
        call_id)) AS gap
    FROM calls WHERE customer_phone != ''
),
sessions AS (
    SELECT *, count(*) FILTER (gap >= 1800) OVER (PARTITION BY customer_phone ORDER BY ended_at,
        call_id) AS number
    FROM gaps
)
SELECT customer_phone, min(ended_at) AS first_ended_at, max(ended_at) AS last_ended_at,
    count(*) AS calls_count,
    count(*) FILTER (status = 'abandoned') AS abandoned, sum(wait_seconds)::BIGINT AS wait_seconds,
    last(status ORDER BY ended_at, call_id) AS last_status
FROM sessions GROUP BY customer_phone, number

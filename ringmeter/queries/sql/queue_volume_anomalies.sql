WITH hours AS (
    SELECT day + unnest(range(24)) * INTERVAL 1 HOUR AS hour_start
    FROM (SELECT DISTINCT date_trunc('day', started_at) AS day FROM calls)
),
grid AS (SELECT unnest((SELECT list(DISTINCT queue_id) FROM calls)) AS queue_id, hour_start FROM hours),
counts AS (
    SELECT queue_id, hour_start, count(call_id) AS calls_count, $abandonment_rate AS abandonment_rate,
        median(calls_count) OVER (PARTITION BY queue_id, hour(hour_start)) AS usual_calls
    FROM grid LEFT JOIN (SELECT *, date_trunc('hour', started_at) AS hour_start FROM calls)
        USING (queue_id, hour_start)
    GROUP BY 1, 2
)
SELECT queue_id, hour_start, calls_count, usual_calls,
    median(abs(calls_count - usual_calls)) OVER (PARTITION BY queue_id, hour(hour_start)) AS spread,
    (calls_count - usual_calls) / greatest(spread, 1) AS score, abandonment_rate
FROM counts QUALIFY score > 5

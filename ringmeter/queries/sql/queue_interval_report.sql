WITH intervals AS (
    SELECT day + unnest(range(48)) * INTERVAL 30 MINUTES AS interval_start
    FROM (SELECT DISTINCT date_trunc('day', ended_at) AS day FROM calls)
),
grid AS (SELECT interval_start, unnest((SELECT list(queue_id) FROM queues)) AS queue_id FROM intervals)
SELECT queue_id, interval_start, count(call_id) AS calls_count,
    count(*) FILTER (status IN ('completed', 'transferred')) AS handled,
    count(*) FILTER (status = 'abandoned') AS abandoned,
    coalesce(avg(wait_seconds), 0) AS avg_wait_seconds, coalesce(avg(100 * sla_met::INT), 0) AS sla_percent,
    (sum(calls_count) OVER so_far)::BIGINT AS day_calls,
    coalesce(100 * sum(count(*) FILTER (sla_met)) OVER so_far / nullif(day_calls, 0), 0) AS day_sla_percent
FROM grid LEFT JOIN (SELECT *, time_bucket(INTERVAL 30 MINUTES, ended_at) AS interval_start FROM calls)
    USING (queue_id, interval_start)
GROUP BY 1, 2
WINDOW so_far AS (PARTITION BY queue_id, interval_start::DATE ORDER BY interval_start)

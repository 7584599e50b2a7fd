WITH RECURSIVE $next_legs,
paths AS (
    SELECT call_id AS origin, queue_id AS origin_queue, call_id, 1 AS leg FROM next_legs
    UNION ALL
    SELECT origin, origin_queue, next_id, leg + 1 FROM paths JOIN next_legs USING (call_id)
)
SELECT origin AS call_id, arg_max(calls.call_id, leg) AS final_call_id,
    arg_max(queue_id, leg) AS final_queue_id,
    arg_max(status, leg) AS final_status, max(leg) AS legs, sum(wait_seconds)::BIGINT AS total_wait_seconds,
    bool_or(leg > 1 AND queue_id = origin_queue) AS bounced_back
FROM paths JOIN calls USING (call_id)
GROUP BY origin

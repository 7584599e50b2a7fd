SELECT grouping(queue_id, call_type, status, disconnect_reason)::INT AS rolled_up,
    queue_id, call_type, status, disconnect_reason, count(*) AS calls_count,
    count(DISTINCT nullif(customer_phone, '')) AS callers, avg(wait_seconds) AS avg_wait_seconds,
    avg(wait_seconds::BIGINT + talk_seconds + hold_seconds + wrap_up_seconds) AS avg_handle_time
FROM calls GROUP BY CUBE (queue_id, call_type, status, disconnect_reason) HAVING count(*) > 0

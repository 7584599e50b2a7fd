WITH $logged_events, $states,
staff AS (
    SELECT queue_id, count(a.agent_id) AS agents_total, count(*) FILTER (state = 'in_call') AS agents_in_call,
        count(*) FILTER (state = 'wrap_up') AS agents_wrap_up,
        agents_total - agents_in_call - agents_wrap_up AS agents_available
    FROM queues q LEFT JOIN agents a ON a.is_active AND primary_queue = queue_id
    LEFT JOIN states USING (agent_id)
    WHERE q.is_active GROUP BY 1
),
recent AS (
    SELECT queue AS queue_id, count(*) AS calls, $sla_percent AS level, max(wait_seconds) AS longest
    FROM incoming WHERE arrived_at > (SELECT max(arrived_at) - INTERVAL 5 MINUTES FROM incoming) GROUP BY 1
)
SELECT staff.*, coalesce(calls, 0) AS recent_calls, coalesce(level, 0) AS service_level,
    greatest(longest, 0) AS longest_wait_sec
FROM staff LEFT JOIN recent USING (queue_id)

WITH $handled,
gaps AS (
    SELECT *, epoch(answered_at - max(ended_at) OVER (
        PARTITION BY agent_id ORDER BY answered_at,
            call_id ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)) AS gap
    FROM handled WHERE answered_at < ended_at
),
sessions AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY agent_id ORDER BY answered_at,
        call_id) AS number
    FROM gaps
)
SELECT agent_id, min(answered_at) AS session_start, max(ended_at) AS session_end, count(*) AS calls_count,
    count(DISTINCT queue_id) AS queues, sum(talk_seconds)::BIGINT AS talk_seconds,
    greatest(max(gap) FILTER (gap <= 1800), 0) AS longest_idle_seconds
FROM sessions GROUP BY agent_id, number

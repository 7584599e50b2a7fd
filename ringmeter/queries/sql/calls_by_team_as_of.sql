WITH $handled, $accepted_agents,
credited AS (
    SELECT c.*, coalesce(f.primary_queue, a.primary_queue) AS team,
        coalesce(f.is_active, a.is_active) AS active
    FROM handled c JOIN agents a USING (agent_id)
    LEFT JOIN accepted f ON f.agent_id = c.agent_id AND f.submitted_at <= c.ended_at
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY submitted_at DESC, feed_id DESC) = 1
)
SELECT ended_at::DATE AS day, team, count(*) AS calls_count, count(DISTINCT agent_id) AS agents,
    count(*) FILTER (queue_id != team) AS other_queue_calls,
        count(*) FILTER (NOT active) AS inactive_agent_calls,
    avg(talk_seconds) AS avg_talk_seconds, $sla_percent AS sla_percent
FROM credited GROUP BY ALL

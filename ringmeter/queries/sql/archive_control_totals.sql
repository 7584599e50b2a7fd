SELECT ended_at::DATE AS day, count(*) AS calls_count, count(DISTINCT queue_id) AS queues,
    count(DISTINCT agent_id) AS agents, min(ended_at) AS first_ended_at, max(ended_at) AS last_ended_at,
    sum(talk_seconds)::BIGINT AS talk_seconds, count(*) FILTER (created_at::DATE > day) AS late_calls
FROM calls GROUP BY day

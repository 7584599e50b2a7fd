WITH $handled
SELECT ended_at::DATE AS day, queue_id,
    row_number() OVER (PARTITION BY day, queue_id ORDER BY count(*) DESC, agent_id)::INT AS position,
    agent_id, full_name, count(*) AS calls_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY day, queue_id) AS share_percent
FROM handled JOIN agents USING (agent_id)
GROUP BY day, queue_id, agent_id, full_name
QUALIFY position <= 10

WITH $handled
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC,
    agent_id)::INT AS position,
    agent_id, full_name, count(*) AS calls_count
FROM (
    SELECT agent_id, time_bucket(INTERVAL 2 MINUTES,
        ended_at) + to_minutes(unnest([2, 4, 6, 8, 10])) AS window_end
    FROM handled
) JOIN agents USING (agent_id)
GROUP BY window_end, agent_id, full_name
QUALIFY position <= 10

WITH RECURSIVE $handled,
links AS (SELECT DISTINCT ended_at::DATE AS day, agent_id, queue_id FROM handled),
neighbours AS (
    SELECT DISTINCT day, a.queue_id, b.queue_id AS other FROM links a JOIN links b USING (day, agent_id)
),
reach AS (
    FROM neighbours
    UNION
    SELECT r.day, r.queue_id, n.other FROM reach r JOIN neighbours n ON n.day = r.day AND n.queue_id = r.other
),
members AS (
    SELECT DISTINCT day, unnest(['agent', 'queue']) AS member_type, unnest([agent_id, queue_id]) AS member_id,
        pool_id
    FROM links JOIN (SELECT day, queue_id, min(other) AS pool_id FROM reach GROUP BY ALL) USING (day,
        queue_id)
)
SELECT *, count(*) FILTER (member_type = 'queue') OVER pool AS pool_queues,
    count(*) FILTER (member_type = 'agent') OVER pool AS pool_agents
FROM members WINDOW pool AS (PARTITION BY day, pool_id)

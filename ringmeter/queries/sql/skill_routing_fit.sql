WITH $handled
SELECT queue_id,
    CASE WHEN primary_queue = queue_id THEN 'primary' WHEN list_contains(skills, queue_id) THEN 'skilled'
        ELSE 'unskilled' END AS fit,
    count(*) AS calls_count, count(DISTINCT agent_id) AS agents,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY queue_id) AS share_percent,
    count(skill_used) - count(*) FILTER (list_contains(skills, skill_used)) AS skill_not_held,
    avg(talk_seconds) AS avg_talk_seconds, avg(100 * (status = 'transferred')::INT) AS transfer_rate,
    coalesce(avg(customer_rating), 0) AS avg_customer_rating
FROM handled JOIN agents USING (agent_id)
GROUP BY 1, 2

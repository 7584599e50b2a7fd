SELECT *, count(*) OVER (PARTITION BY skill) AS agents_with_skill,
    count(*) OVER (PARTITION BY skill, primary_queue) AS team_agents_with_skill
FROM (
    SELECT unnest(if(list_count(skills) > 0, list_distinct(skills), [NULL])) AS skill,
        agent_id, full_name, primary_queue
    FROM agents WHERE is_active
)

WITH $accepted_agents,
fed AS (
    SELECT agent_id, f.full_name, f.email, f.primary_queue, f.skills,
        coalesce(stored.hire_date, first(f.hire_date) OVER in_order) AS hire_date, f.is_active,
        if(stored.email IS NULL, first(submitted_at) OVER in_order, stored.created_at) AS created_at,
        submitted_at AS updated_at
    FROM accepted f LEFT JOIN agents stored USING (agent_id)
    WINDOW in_order AS (PARTITION BY agent_id ORDER BY submitted_at, feed_id)
    QUALIFY lead(feed_id) OVER in_order IS NULL
)
FROM fed UNION ALL BY NAME FROM agents ANTI JOIN fed USING (agent_id)

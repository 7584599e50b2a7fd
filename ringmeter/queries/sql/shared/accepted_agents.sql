-- `accepted`: the rows of the agent feed that an upsert takes.
sound AS (
    FROM agent_feed
    WHERE length(agent_id) <= 50 AND length(full_name) <= 100 AND length(email) <= 100
        AND length(primary_queue) <= 50 AND hire_date IS NOT NULL
),
accepted AS (
    SELECT f.* REPLACE (coalesce(f.skills, []) AS skills, coalesce(f.is_active, true) AS is_active)
    FROM sound f LEFT JOIN agents holder ON holder.email = f.email
    QUALIFY f.agent_id = coalesce(
        holder.agent_id, first(f.agent_id) OVER (PARTITION BY f.email ORDER BY submitted_at, feed_id))
)

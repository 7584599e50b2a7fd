WITH $accepted_agents,
records AS (
    SELECT agent_id, primary_queue, skills, is_active, submitted_at AS valid_from FROM accepted
    QUALIFY feed_id = max(feed_id) OVER (PARTITION BY agent_id, submitted_at)
    UNION ALL
    SELECT agent_id, primary_queue, skills, is_active, NULL FROM agents
),
changes AS (
    FROM records
    QUALIFY (primary_queue, skills, is_active) IS DISTINCT FROM
        lag((primary_queue, skills, is_active)) OVER (PARTITION BY agent_id ORDER BY valid_from NULLS FIRST)
)
SELECT agent_id, (row_number() OVER in_order)::INT AS version, primary_queue, skills, is_active, valid_from,
    lead(valid_from) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY agent_id ORDER BY valid_from NULLS FIRST)

WITH holders AS (SELECT email, agent_id FROM agents UNION SELECT email, agent_id FROM agent_feed),
checked AS (
    SELECT 'agent_feed' AS feed, feed_id, agent_id AS record_id, [
        CASE WHEN agent_id || full_name || email || primary_queue || hire_date IS NULL
            THEN 'missing_value' END,
        CASE WHEN count(agent_id) OVER (PARTITION BY agent_id, submitted_at) > 1 THEN 'repeated_key' END,
        CASE WHEN EXISTS (FROM holders h WHERE h.email = f.email AND h.agent_id != f.agent_id)
            THEN 'shared_email' END,
        CASE WHEN length(agent_id) > 50 OR length(primary_queue) > 50 OR length(full_name) > 100
            OR length(email) > 100 THEN 'too_long' END] AS found
    FROM agent_feed f
    UNION ALL
    SELECT 'queue_feed', feed_id, queue_id, [
        CASE WHEN queue_id IS NULL OR queue_name IS NULL THEN 'missing_value' END,
        CASE WHEN count(queue_id) OVER (PARTITION BY queue_id, submitted_at) > 1 THEN 'repeated_key' END,
        CASE WHEN length(queue_id) > 50 OR length(queue_name) > 100 THEN 'too_long' END]
    FROM queue_feed
)
SELECT feed, feed_id, record_id, list_filter(found, lambda finding: finding IS NOT NULL) AS findings
FROM checked WHERE list_count(found) > 0

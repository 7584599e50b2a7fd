WITH queue_faults AS (
    SELECT *, CASE WHEN (length(queue_id) <= 50 AND length(queue_name) <= 100
        AND (sla_threshold_seconds::TEXT || priority || is_active) IS NOT NULL) IS NOT TRUE
        THEN 'invalid' END AS fault
    FROM restored_queues
), queue_rows AS (
    SELECT *, coalesce(fault,
        if(row_id > min(row_id) OVER (PARTITION BY queue_id, fault), 'duplicate_key', 'loaded')) AS outcome
    FROM queue_faults
), agent_faults AS (
    SELECT *, CASE WHEN (length(agent_id) <= 50 AND length(primary_queue) <= 50 AND length(full_name) <= 100
        AND length(email) <= 100 AND (skills::TEXT || hire_date || is_active) IS NOT NULL) IS NOT TRUE
        THEN 'invalid' END AS fault
    FROM restored_agents
), agent_keys AS (
    SELECT row_id, agent_id, email, coalesce(fault,
        if(row_id > min(row_id) OVER (PARTITION BY agent_id, fault), 'duplicate_key', NULL)) AS fault
    FROM agent_faults
), agent_rows AS (
    SELECT *, coalesce(fault,
        if(row_id > min(row_id) OVER (PARTITION BY email, fault), 'duplicate_email', 'loaded')) AS outcome
    FROM agent_keys
), call_faults AS (
    SELECT row_id, call_id, CASE
        WHEN (call_id || queue_id || call_type || started_at || ended_at || status || wait_seconds
                || talk_seconds || hold_seconds || wrap_up_seconds || transfer_count || sla_met) IS NULL
            OR greatest(length(call_id), length(agent_id), length(queue_id), length(skill_used)) > 50
            OR length(customer_phone) > 20 OR length(disconnect_reason) > 30 OR length(ivr_path) > 200
            OR call_type NOT IN ('inbound', 'outbound', 'callback')
            OR status NOT IN ('completed', 'abandoned', 'transferred', 'voicemail')
            OR customer_rating NOT BETWEEN 1 AND 5 OR sentiment_score NOT BETWEEN -1 AND 1 THEN 'invalid'
        WHEN queue_id NOT IN (SELECT queue_id FROM queue_rows WHERE outcome = 'loaded')
            OR (agent_id IS NOT NULL
                AND agent_id NOT IN (SELECT agent_id FROM agent_rows WHERE outcome = 'loaded')) THEN 'orphan'
        END AS fault
    FROM restored_calls
), metric_faults AS (
    SELECT row_id, id, CASE
        WHEN (name || id || value || time_window || calculated_at) IS NULL
            OR greatest(length(name), length(queue_id)) > 50 OR length(time_window) > 10 THEN 'invalid'
        WHEN queue_id IS NOT NULL
            AND queue_id NOT IN (SELECT queue_id FROM queue_rows WHERE outcome = 'loaded') THEN 'orphan'
        END AS fault
    FROM restored_metrics
)
SELECT 'queues' AS table_name, row_id, outcome FROM queue_rows
UNION ALL SELECT 'agents', row_id, outcome FROM agent_rows
UNION ALL SELECT 'calls', row_id, coalesce(fault,
    if(row_id > min(row_id) OVER (PARTITION BY call_id, fault), 'duplicate_key', 'loaded')) FROM call_faults
UNION ALL SELECT 'global_metrics', row_id, coalesce(fault,
    if(row_id > min(row_id) OVER (PARTITION BY id, fault), 'duplicate_key', 'loaded')) FROM metric_faults

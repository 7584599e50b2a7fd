-- From `some_calls`, `some_agents`, `some_queues` and `some_metrics`: the rows that break each constraint.
cells (table_name, column_name, cell) AS (
    SELECT 'calls', * FROM (SELECT COLUMNS(*)::TEXT FROM some_calls)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'agents', * FROM (SELECT COLUMNS(*)::TEXT FROM some_agents)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'queues', * FROM (SELECT COLUMNS(*)::TEXT FROM some_queues)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'global_metrics', * FROM (SELECT COLUMNS(*)::TEXT FROM some_metrics)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
), rules AS (
    SELECT table_name, unnest(string_split(names, ' ')) AS column_name, rule, longest FROM (VALUES
        ('queues', 'required', 'queue_id queue_name sla_threshold_seconds priority is_active', NULL),
        ('queues', 'unique', 'queue_id', NULL),
        ('queues', 'length', 'queue_id', 50),
        ('queues', 'length', 'queue_name', 100),
        ('agents', 'required', 'agent_id full_name email primary_queue skills hire_date is_active', NULL),
        ('agents', 'unique', 'agent_id email', NULL),
        ('agents', 'length', 'agent_id primary_queue', 50),
        ('agents', 'length', 'full_name email', 100),
        ('calls', 'required', 'call_id queue_id call_type started_at ended_at status sla_met', NULL),
        ('calls', 'required', 'wait_seconds talk_seconds hold_seconds wrap_up_seconds transfer_count', NULL),
        ('calls', 'unique', 'call_id', NULL),
        ('calls', 'length', 'call_id agent_id queue_id skill_used', 50),
        ('calls', 'length', 'customer_phone call_type status', 20),
        ('calls', 'length', 'disconnect_reason', 30),
        ('calls', 'length', 'ivr_path', 200),
        ('calls', 'value', 'call_type status customer_rating sentiment_score', NULL),
        ('calls', 'reference', 'agent_id queue_id', NULL),
        ('global_metrics', 'required', 'id name value time_window calculated_at', NULL),
        ('global_metrics', 'unique', 'id', NULL),
        ('global_metrics', 'length', 'name queue_id', 50),
        ('global_metrics', 'length', 'time_window', 10),
        ('global_metrics', 'reference', 'queue_id', NULL)
    ) listed (table_name, rule, names, longest)
), described AS (
    SELECT cells.*, count(*) OVER (PARTITION BY table_name, column_name, cell) AS copies, is_key
    FROM cells LEFT JOIN (
        SELECT 'agent_id' AS column_name, agent_id AS cell, true AS is_key FROM some_agents
        UNION SELECT 'queue_id', queue_id, true FROM some_queues
    ) USING (column_name, cell)
)
SELECT table_name, column_name, rule, count(copies) AS rows_checked, count(copies) FILTER (CASE
        WHEN cell IS NULL THEN rule = 'required'
        WHEN rule = 'unique' THEN copies > 1
        WHEN rule = 'length' THEN length(cell) > longest
        WHEN rule = 'reference' THEN is_key IS NULL
        WHEN rule = 'value' THEN CASE column_name
            WHEN 'call_type' THEN cell NOT IN ('inbound', 'outbound', 'callback')
            WHEN 'status' THEN cell NOT IN ('completed', 'abandoned', 'transferred', 'voicemail')
            WHEN 'customer_rating' THEN try_cast(cell AS INT) NOT BETWEEN 1 AND 5
            ELSE try_cast(cell AS DOUBLE) NOT BETWEEN -1 AND 1 END
    END) AS violations
FROM rules LEFT JOIN described USING (table_name, column_name) GROUP BY ALL

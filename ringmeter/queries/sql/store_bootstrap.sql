WITH loaded(table_name, row_count) AS (
    SELECT 'calls', count(*) FROM calls
    UNION ALL SELECT 'agents', count(*) FROM agents
    UNION ALL SELECT 'queues', count(*) FROM queues
    UNION ALL SELECT 'global_metrics', count(*) FROM global_metrics
)
SELECT 'before' AS phase, table_name, false AS present, NULL::BIGINT AS row_count FROM loaded
UNION ALL
SELECT 'after', table_name, true, row_count FROM loaded

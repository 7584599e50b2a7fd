-- From `audited`: the findings per run and window.
counting AS (
    SELECT calculated_at, time_window, queue_id, name, count(*) AS copies,
        last(value ORDER BY id NULLS FIRST, value NULLS FIRST) AS value
    FROM audited GROUP BY ALL
), runs AS (
    SELECT calculated_at, time_window,
        sum(value) FILTER (queue_id IS NULL AND name = 'calls_count') AS calls_count,
        sum(value) FILTER (queue_id IS NOT NULL AND name = 'calls_count') AS queue_sum,
        sum(value) FILTER (queue_id IS NULL AND starts_with(name, 'status_')) AS status_sum,
        sum(value) FILTER (queue_id IS NULL AND starts_with(name, 'agent_calls_')) AS agent_sum,
        coalesce(sum(value) FILTER (
            queue_id IS NULL AND name IN ('status_completed', 'status_transferred')), 0) AS handled_calls,
        count(value) FILTER (queue_id IS NULL AND list_contains($kpi_names, name)) AS kpis,
        count(value) FILTER (queue_id IS NOT NULL AND is_queue_kpi) AS queue_kpis,
        count(DISTINCT queue_id) AS queues,
        count(*) FILTER (CASE WHEN queue_id IS NOT NULL THEN is_queue_kpi
            ELSE list_contains($kpi_names, name)
                OR (time_window = '10m' AND regexp_matches(name, '^(status|agent_calls)_')) END
            IS NOT TRUE) AS strangers,
        max(copies) AS copies
    FROM (
        SELECT *, name IN ('calls_count', 'avg_wait_seconds', 'sla_percent', 'abandonment_rate') AS is_queue_kpi
        FROM counting)
    GROUP BY ALL
), expected AS (
    SELECT calculated_at, unnest(['2m', '10m']) AS time_window FROM runs
    UNION SELECT calculated_at, time_window FROM runs
)
SELECT e.calculated_at, e.time_window, calls_count, coalesce(queue_sum, 0) AS queue_calls,
    coalesce(status_sum, 0) AS status_calls, coalesce(agent_sum, 0) AS agent_calls,
    list_sort(list_distinct([
        CASE WHEN copies IS NULL THEN 'missing_window' END,
        CASE WHEN coalesce(e.time_window, '') NOT IN ('2m', '10m') THEN 'unknown_window' END,
        CASE WHEN kpis < 10 THEN 'missing_kpi' END,
        CASE WHEN queue_kpis < 4 * queues THEN 'missing_queue_kpi' END,
        CASE WHEN handled_calls > 0 AND agent_calls = 0 THEN 'missing_agents' END,
        CASE WHEN strangers > 0 THEN 'unknown_name' END,
        CASE WHEN copies > 1 THEN 'repeated_name' END,
        CASE WHEN queue_calls != calls_count THEN 'queues_differ' END,
        CASE WHEN e.time_window = '10m' AND status_calls != calls_count THEN 'statuses_differ' END,
        CASE WHEN agent_calls > handled_calls THEN 'agents_exceed_handled' END
    ])) AS findings
FROM expected e LEFT JOIN runs r
    ON e.calculated_at IS NOT DISTINCT FROM r.calculated_at AND e.time_window IS NOT DISTINCT FROM r.time_window

-- From `counted`, each run's windows left-joined with their calls: the rows of these runs.
SELECT calculated_at, time_window, NULL::VARCHAR AS queue_id, name, value
FROM (UNPIVOT (SELECT calculated_at, time_window, $overall_kpis FROM counted GROUP BY ALL)
      ON COLUMNS(* EXCLUDE (calculated_at, time_window)))
UNION ALL
FROM (UNPIVOT (SELECT calculated_at, time_window, queue_id, $queue_kpis
               FROM counted WHERE call_id IS NOT NULL GROUP BY ALL)
      ON calls_count, avg_wait_seconds, sla_percent, abandonment_rate)
UNION ALL
SELECT calculated_at, time_window, NULL, 'status_' || status, count(*)
FROM counted WHERE time_window = '10m' AND call_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT calculated_at, time_window, NULL, 'agent_calls_' || agent_id, count(*)
FROM counted WHERE time_window = '10m' AND agent_id IS NOT NULL AND status IN ('completed', 'transferred')
GROUP BY ALL

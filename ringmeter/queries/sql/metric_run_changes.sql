WITH $run_rows,
steps AS (
    SELECT *, lag(calculated_at) OVER (PARTITION BY time_window ORDER BY calculated_at) AS previous_run_at,
        floor(epoch(calculated_at - previous_run_at) / 120 + 0.5)::BIGINT AS beats
    FROM runs
)
SELECT m.calculated_at, m.time_window, m.queue_id, m.name, m.value, previous_run_at,
    p.value AS previous_value, m.value - p.value AS value_change,
    CASE WHEN beats IS NOT NULL THEN greatest(beats - 1, 0) END AS missed_runs
FROM run_rows m JOIN steps USING (time_window, calculated_at)
LEFT JOIN run_rows p ON p.calculated_at = previous_run_at AND p.time_window = m.time_window
    AND p.name = m.name AND p.queue_id IS NOT DISTINCT FROM m.queue_id

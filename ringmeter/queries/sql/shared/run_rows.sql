-- `runs` per window, `run_rows` with one row per metric of a run, and `latest_rows` of the latest runs.
runs AS (
    SELECT DISTINCT time_window, calculated_at FROM global_metrics
    WHERE name = 'calls_count' AND queue_id IS NULL
),
run_rows AS (
    FROM global_metrics SEMI JOIN runs USING (time_window, calculated_at)
    QUALIFY id = max(id) OVER (PARTITION BY time_window, calculated_at, queue_id, name)
),
latest_rows AS (FROM run_rows QUALIFY calculated_at = max(calculated_at) OVER (PARTITION BY time_window))

WITH $run_rows
SELECT time_window, queue_id, name, value FROM latest_rows
WHERE queue_id IS NOT NULL AND time_window IN ('2m', '10m')

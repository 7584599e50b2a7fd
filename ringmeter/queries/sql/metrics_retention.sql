SELECT id, name, value, time_window, queue_id, calculated_at FROM global_metrics
WHERE calculated_at >= (SELECT max(calculated_at) - INTERVAL 1 HOUR FROM global_metrics)

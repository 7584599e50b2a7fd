WITH $run_rows
SELECT time_window, name, value, calculated_at FROM latest_rows WHERE queue_id IS NULL
UNION ALL
SELECT time_window, unnest($kpi_names), 0, now() FROM (SELECT $windows) WHERE NOT EXISTS (FROM runs)

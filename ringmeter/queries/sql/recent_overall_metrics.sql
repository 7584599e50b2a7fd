SELECT row_number() OVER (ORDER BY calculated_at DESC, time_window, name, id)::INT AS position,
    id, name, value, time_window, calculated_at
FROM global_metrics WHERE queue_id IS NULL
QUALIFY position <= 100

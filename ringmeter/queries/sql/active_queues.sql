SELECT row_number() OVER (ORDER BY priority, queue_name, queue_id)::INT AS position, queue_id, queue_name,
    description, sla_threshold_seconds, priority, is_active
FROM queues WHERE is_active

added_queues AS (
    SELECT queue_id, queue_name, description, coalesce(sla_threshold_seconds, 20) AS sla_threshold_seconds,
        coalesce(priority, 1) AS priority, coalesce(is_active, true) AS is_active, submitted_at AS created_at
    FROM queue_feed ANTI JOIN queues USING (queue_id)
    WHERE length(queue_id) <= 50 AND length(queue_name) <= 100
    QUALIFY row_number() OVER (PARTITION BY queue_id ORDER BY submitted_at, feed_id) = 1
)

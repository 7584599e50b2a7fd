SELECT DISTINCT event_id, call_id, customer_phone, queue, arrived_at + INTERVAL 30 MINUTES AS due_at
FROM call_events w
WHERE status = 'abandoned' AND customer_phone != '' AND due_at < (SELECT max(arrived_at) FROM call_events)
    AND NOT EXISTS (
        FROM call_events c
        WHERE c.customer_phone = w.customer_phone AND c.status IN ('completed', 'transferred')
            AND c.arrived_at > w.arrived_at AND c.arrived_at <= w.arrived_at + INTERVAL 30 MINUTES)

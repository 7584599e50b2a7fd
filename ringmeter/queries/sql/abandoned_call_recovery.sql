SELECT c.call_id, c.queue_id, c.status,
    CASE WHEN coalesce(c.customer_phone, '') = '' THEN 'no_number' WHEN n.call_id IS NULL THEN 'lost'
        WHEN n.call_type = 'inbound' THEN 'redialled' ELSE 'called_back' END AS outcome,
    n.call_id AS recovery_call_id, epoch(n.started_at - c.ended_at) AS recovery_seconds
FROM calls c LEFT JOIN calls n ON n.customer_phone = nullif(c.customer_phone, '')
    AND n.status IN ('completed', 'transferred')
    AND n.started_at > c.ended_at AND n.started_at <= c.ended_at + INTERVAL 24 HOURS
WHERE c.status IN ('abandoned', 'voicemail')
QUALIFY row_number() OVER (PARTITION BY c.call_id ORDER BY n.started_at, n.call_id) = 1

-- Each transferred call with the id of its next leg, if it has one.
next_legs AS (
    SELECT c.call_id, c.queue_id, n.call_id AS next_id
    FROM calls c LEFT JOIN calls n ON n.customer_phone = nullif(c.customer_phone, '')
        AND n.started_at > c.started_at
        AND n.started_at BETWEEN c.ended_at AND c.ended_at + INTERVAL 10 MINUTES
    WHERE c.status = 'transferred'
    QUALIFY row_number() OVER (PARTITION BY c.call_id ORDER BY n.started_at, n.call_id) = 1
)

WITH waits AS (FROM calls WHERE call_type = 'inbound' AND wait_seconds >= 0),
losses AS (SELECT queue_id, wait_seconds, count(*) AS abandoned FROM waits WHERE status = 'abandoned'
    GROUP BY ALL)
SELECT l.queue_id, l.wait_seconds, count(*) AS at_risk, abandoned,
    product(1 - abandoned / at_risk) OVER (PARTITION BY l.queue_id ORDER BY l.wait_seconds) AS still_waiting
FROM losses l JOIN waits w ON w.queue_id = l.queue_id AND w.wait_seconds >= l.wait_seconds
GROUP BY l.queue_id, l.wait_seconds, abandoned

WITH $next_legs
SELECT t.queue_id AS from_queue, n.queue_id AS to_queue, count(*) AS transfers,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY t.queue_id) AS share_percent,
    avg(n.wait_seconds) AS avg_next_wait_seconds, count(*) FILTER (n.status = 'abandoned') AS next_abandoned
FROM next_legs t LEFT JOIN calls n ON n.call_id = t.next_id
GROUP BY 1, 2

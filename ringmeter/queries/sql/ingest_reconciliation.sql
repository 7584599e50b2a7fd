WITH $logged_events, $judged,
fates AS (
    SELECT arrived_at, queue, CASE
        WHEN row_number() OVER (PARTITION BY event_id) > 1 THEN 'reread'
        WHEN reasons != [] THEN 'rejected'
        WHEN call_id IN (SELECT call_id FROM calls) THEN 'already_stored'
        WHEN event_id NOT IN (SELECT event_id FROM firsts) THEN 'duplicate'
        ELSE 'inserted' END AS fate
    FROM judged
)
SELECT arrived_at::DATE AS day, queue, count(*) AS received,
    count(*) FILTER (fate = 'reread') AS reread,
    count(*) FILTER (fate = 'rejected') AS rejected,
    count(*) FILTER (fate = 'already_stored') AS already_stored,
    count(*) FILTER (fate = 'duplicate') AS duplicate,
    count(*) FILTER (fate = 'inserted') AS inserted
FROM fates GROUP BY ALL

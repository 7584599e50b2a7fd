WITH $logged_events, $judged
SELECT event_id, call_id, arrived_at, reasons
FROM (SELECT DISTINCT event_id, call_id, arrived_at FROM call_events)
JOIN (SELECT DISTINCT event_id, reasons FROM judged WHERE reasons != []) USING (event_id)

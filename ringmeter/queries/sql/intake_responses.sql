WITH $request_events
SELECT request_id, http_status, count(event_id)::INT AS events_received,
    min(call_id) FILTER (endpoint = '/api/events') AS call_id
FROM answers LEFT JOIN incoming ON event_id = request_id
GROUP BY ALL

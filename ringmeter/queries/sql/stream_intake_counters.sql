WITH $request_events
SELECT date_trunc('minute', received_at) AS minute_start,
    count(DISTINCT request_id) AS requests,
    count(*) FILTER (http_status != 202) AS refused,
    count(event_id) AS events_received,
    sum(events_received) OVER (ORDER BY minute_start)::BIGINT AS total_events_received
FROM answers LEFT JOIN incoming ON event_id = request_id
GROUP BY 1

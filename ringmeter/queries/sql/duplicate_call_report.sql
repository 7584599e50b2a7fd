WITH per_call AS (
    SELECT coalesce(call_id, '') AS call_id, count(*) AS deliveries, count(DISTINCT event_id) AS events,
        count(DISTINCT row(*COLUMNS(* EXCLUDE (event_id, arrived_at, call_id)))) AS versions,
        first(event_id ORDER BY arrived_at, event_id) AS first_event_id,
        min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
    FROM call_events GROUP BY 1
)
SELECT per_call.*, calls.call_id IS NOT NULL AS already_stored
FROM per_call LEFT JOIN calls ON calls.call_id = per_call.call_id
WHERE deliveries > 1 OR already_stored

WITH $logged_events, $states
SELECT agent_id, event_id AS last_event_id, arrived_at AS last_arrived_at, status AS last_status, state
FROM states

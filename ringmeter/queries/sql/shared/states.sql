-- From `incoming`: each agent's last event, and their state at the last arrival.
states AS (
    SELECT *, $agent_state AS state
    FROM (SELECT *, max(arrived_at) OVER () AS moment FROM incoming)
    WHERE agent_id != ''
    QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY arrived_at DESC, event_id DESC) = 1
)

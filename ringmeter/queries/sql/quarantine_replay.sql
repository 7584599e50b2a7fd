WITH $logged_events, $judged, $accepted_agents, $added_queues
SELECT call_id, event_id, nullif(agent_id, '') AS agent_id, queue AS queue_id, arrived_at, ended_at,
    list_contains(reasons, 'unknown_agent') AS agent_was_unknown,
    list_contains(reasons, 'unknown_queue') AS queue_was_unknown
FROM judged ANTI JOIN calls USING (call_id) ANTI JOIN firsts USING (call_id)
WHERE list_has_all(['unknown_agent', 'unknown_queue'], reasons)
    AND (NOT agent_was_unknown OR agent_id IN (SELECT agent_id FROM accepted))
    AND (NOT queue_was_unknown OR queue IN (SELECT queue_id FROM added_queues))
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY arrived_at, event_id) = 1

-- `incoming`: the rows of the event log, with absent values filled in.
incoming AS (
    SELECT event_id, 0 AS position, arrived_at, started_at, answered_at, ended_at, customer_rating,
        sentiment_score,
        coalesce(COLUMNS(['call_id', 'agent_id', 'customer_phone', 'queue', 'call_type', 'skill_used',
                          'ivr_path', 'status', 'disconnect_reason']), ''),
        coalesce(COLUMNS('_seconds|transfer_count'), 0),
        coalesce(COLUMNS(['is_first_call_resolution', 'sla_met']), false)
    FROM call_events
)

-- From `incoming`: the rows that the call history gains.
$judged,
new_calls AS (
    SELECT call_id, nullif(agent_id, '') AS agent_id, customer_phone, queue AS queue_id, call_type,
        started_at, answered_at, ended_at, status, disconnect_reason, wait_seconds, talk_seconds,
        hold_seconds, wrap_up_seconds, transfer_count, is_first_call_resolution, customer_rating,
        sentiment_score, sla_met, nullif(ivr_path, '') AS ivr_path, nullif(skill_used, '') AS skill_used,
        arrived_at AS created_at
    FROM firsts ANTI JOIN calls USING (call_id)
)

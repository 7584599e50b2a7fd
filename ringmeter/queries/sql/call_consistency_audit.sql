WITH checks AS (
    SELECT call_id, queue_id,
        sla_met != (handled AND wait_seconds <= 20) AS sla_flag,
        ended_at != started_at + to_seconds(wait_seconds::BIGINT + talk_seconds + wrap_up_seconds) AS duration,
        CASE WHEN handled THEN answered_at IS NULL OR answered_at != started_at + to_seconds(wait_seconds)
            ELSE answered_at IS NOT NULL END AS answer_time,
        NOT handled AND (coalesce(agent_id, skill_used) IS NOT NULL
            OR [talk_seconds, hold_seconds, wrap_up_seconds] != [0, 0, 0]) AS unanswered_work,
        status != 'completed' AND (customer_rating IS NOT NULL OR is_first_call_resolution)
            OR NOT handled AND sentiment_score IS NOT NULL
            OR status != 'transferred' AND transfer_count > 0
            OR call_type != 'inbound' AND ivr_path IS NOT NULL AS misplaced_field,
        concat(status, ':', disconnect_reason) NOT IN (
            'completed:customer_hangup', 'completed:agent_hangup', 'abandoned:timeout',
            'abandoned:customer_hangup', 'transferred:transfer', 'voicemail:voicemail') AS disconnect_reason
    FROM (SELECT *, status IN ('completed', 'transferred') AS handled FROM calls)
)
SELECT call_id, name AS rule, queue_id
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (call_id, queue_id)))
WHERE value

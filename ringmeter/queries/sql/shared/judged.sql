-- From `incoming`: `judged` with the rules each event breaks, and `firsts`, the first valid one per call.
judged AS (
    SELECT *, list_filter([
        CASE WHEN call_type NOT IN ('inbound', 'outbound', 'callback') THEN 'bad_call_type' END,
        CASE WHEN customer_rating NOT BETWEEN 1 AND 5 THEN 'bad_rating' END,
        CASE WHEN isnan(sentiment_score) OR abs(sentiment_score) > 1 THEN 'bad_sentiment' END,
        CASE WHEN status NOT IN ('completed', 'abandoned', 'transferred', 'voicemail') THEN 'bad_status' END,
        CASE WHEN started_at IS NULL OR ended_at IS NULL THEN 'missing_time' END,
        CASE WHEN greatest(length(call_id), length(agent_id), length(queue), length(skill_used)) > 50
            OR greatest(length(customer_phone), length(call_type), length(status)) > 20
            OR length(disconnect_reason) > 30 OR length(ivr_path) > 200 THEN 'too_long' END,
        CASE WHEN agent_id != '' AND agent_id NOT IN (SELECT agent_id FROM agents) THEN 'unknown_agent' END,
        CASE WHEN queue NOT IN (SELECT queue_id FROM queues) THEN 'unknown_queue' END
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM incoming
),
firsts AS (
    FROM judged WHERE reasons = []
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY arrived_at, event_id, position) = 1
)

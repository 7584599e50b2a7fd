-- From `texts` (id, position, arrived_at, text): each text as an event, if it is in the wire form.
documents AS (SELECT id, position, arrived_at, CASE WHEN $strict_json THEN text END AS doc FROM texts),
members AS (
    SELECT d.id, d.position, m.type, m.value ->> '' AS token,
        translate(m.key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM documents d, json_each(d.doc) m
    QUALIFY row_number() OVER (PARTITION BY d.id, d.position, name ORDER BY m.id DESC) = 1
),
objects AS (
    SELECT id, position, map(list(name), list(token)) AS field, bool_and(CASE
        WHEN name IN ('call_id', 'agent_id', 'customer_phone', 'queue', 'call_type', 'skill_used', 'ivr_path',
                      'status', 'disconnect_reason') THEN type = 'VARCHAR'
        WHEN name IN ('started_at', 'answered_at', 'ended_at') THEN try_cast(token AS TIMESTAMPTZ) IS NOT NULL
            AND regexp_full_match(token, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?'
                                         || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
        WHEN name IN ('wait_seconds', 'talk_seconds', 'hold_seconds', 'wrap_up_seconds', 'transfer_count',
                      'customer_rating') THEN type LIKE '%BIGINT' AND try_cast(token AS INT) IS NOT NULL
        WHEN name IN ('is_first_call_resolution', 'sla_met') THEN type = 'BOOLEAN'
        WHEN name = 'sentiment_score' THEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        ELSE true END) AS well_typed
    FROM members WHERE name IS NOT NULL AND type != 'NULL' GROUP BY ALL
),
verdicts AS (
    SELECT *, coalesce(json_type(doc) IN ('OBJECT', 'NULL'), false) AND well_typed IS NOT false AS decodes
    FROM documents LEFT JOIN objects USING (id, position)
),
decoded AS (
    SELECT id AS event_id, position, arrived_at,
        coalesce(field['call_id'], '') AS call_id,
        coalesce(field['agent_id'], '') AS agent_id,
        coalesce(field['customer_phone'], '') AS customer_phone,
        coalesce(field['queue'], '') AS queue,
        coalesce(field['call_type'], '') AS call_type,
        coalesce(field['skill_used'], '') AS skill_used,
        coalesce(field['ivr_path'], '') AS ivr_path,
        try_cast(field['started_at'] AS TIMESTAMPTZ) AS started_at,
        try_cast(field['answered_at'] AS TIMESTAMPTZ) AS answered_at,
        try_cast(field['ended_at'] AS TIMESTAMPTZ) AS ended_at,
        coalesce(field['status'], '') AS status,
        coalesce(field['disconnect_reason'], '') AS disconnect_reason,
        coalesce(try_cast(field['wait_seconds'] AS INT), 0) AS wait_seconds,
        coalesce(try_cast(field['talk_seconds'] AS INT), 0) AS talk_seconds,
        coalesce(try_cast(field['hold_seconds'] AS INT), 0) AS hold_seconds,
        coalesce(try_cast(field['wrap_up_seconds'] AS INT), 0) AS wrap_up_seconds,
        coalesce(try_cast(field['transfer_count'] AS INT), 0) AS transfer_count,
        coalesce(field['is_first_call_resolution'] = 'true', false) AS is_first_call_resolution,
        coalesce(field['sla_met'] = 'true', false) AS sla_met,
        try_cast(field['customer_rating'] AS INT) AS customer_rating,
        try_cast(field['sentiment_score'] AS DOUBLE) AS sentiment_score
    FROM verdicts WHERE decodes
)

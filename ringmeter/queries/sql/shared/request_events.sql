-- `answers`: each request's status. `incoming`: the events of the accepted requests.
bodies AS (
    SELECT *, CASE WHEN $strict_json THEN text END AS doc
    FROM (SELECT * RENAME (body AS text) FROM intake_requests)
),
texts AS (
    SELECT request_id AS id, 0 AS position, received_at AS arrived_at, text
    FROM bodies WHERE endpoint = '/api/events'
    UNION ALL
    SELECT request_id, try_cast(e.key AS INT), received_at, coalesce(e.value::VARCHAR, 'null')
    FROM bodies, json_each(doc) e WHERE endpoint = '/api/events/batch' AND json_type(doc) = 'ARRAY'
),
$decoded,
answers AS (
    SELECT request_id, received_at, endpoint, CASE
        WHEN endpoint NOT IN ('/api/events', '/api/events/batch') THEN 404
        WHEN http_method != 'POST' THEN 405
        WHEN doc IS NULL OR request_id IN (SELECT id FROM verdicts WHERE NOT decodes) THEN 400
        WHEN endpoint = '/api/events/batch' AND json_type(doc) NOT IN ('ARRAY', 'NULL') THEN 400
        ELSE 202 END AS http_status
    FROM bodies
),
incoming AS (FROM decoded WHERE event_id IN (SELECT request_id FROM answers WHERE http_status = 202))

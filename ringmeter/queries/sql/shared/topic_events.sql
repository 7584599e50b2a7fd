-- `incoming`: the events of the topic messages that decode.
texts AS (SELECT message_id AS id, 0 AS position, arrived_at, payload AS text FROM topic_messages),
$decoded,
incoming AS (FROM decoded)

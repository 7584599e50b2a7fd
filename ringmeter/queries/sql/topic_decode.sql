WITH $topic_events
SELECT message_id, event_id IS NOT NULL AS decoded, incoming.* EXCLUDE (event_id, position, arrived_at)
FROM topic_messages LEFT JOIN incoming ON event_id = message_id

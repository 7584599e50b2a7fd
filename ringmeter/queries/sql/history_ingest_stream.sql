WITH $topic_events, $new_calls
FROM new_calls

WITH $logged_events, $new_calls
FROM new_calls UNION ALL BY NAME FROM calls

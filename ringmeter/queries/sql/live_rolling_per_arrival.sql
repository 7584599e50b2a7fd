WITH $logged_events, $buffers
FROM buffers

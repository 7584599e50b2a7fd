WITH $topic_events, $buffers, $states,
newest AS (
    SELECT *, (SELECT count(*)::INT FROM states WHERE state = 'in_call') AS agents_in_call,
        (SELECT count(*)::INT FROM states WHERE state = 'wrap_up') AS agents_wrap_up
    FROM buffers WHERE arrived_at = (SELECT max(arrived_at) FROM incoming)
)
SELECT arrived_at AS updated_at, greatest(20 - agents_in_call - agents_wrap_up, 0) AS agents_available,
    agents_in_call, agents_wrap_up, 0 AS agents_offline, longest_wait_sec, avg_wait_sec, calls_per_minute,
    service_level, abandonment_rate
FROM newest

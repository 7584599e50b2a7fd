WITH $topic_events, $buffers,
ticks AS (
    SELECT to_timestamp((epoch_us(max(arrived_at)) + 999999) // 1000000 - unnest(range(60))) AS moment
    FROM incoming
), states AS (
    SELECT moment, $agent_state AS state
    FROM ticks JOIN incoming ON arrived_at <= moment AND agent_id != ''
    QUALIFY row_number() OVER (PARTITION BY moment, agent_id ORDER BY arrived_at DESC, event_id DESC) = 1
), busy AS (
    SELECT moment, count(*) FILTER (state = 'in_call')::INT AS agents_in_call,
        count(*) FILTER (state = 'wrap_up')::INT AS agents_wrap_up
    FROM ticks LEFT JOIN states USING (moment) GROUP BY moment
)
SELECT row_number() OVER (ORDER BY moment)::INT - 1 AS position, moment AS updated_at,
    greatest(20 - agents_in_call - agents_wrap_up, 0) AS agents_available, agents_in_call, agents_wrap_up,
    0 AS agents_offline, longest_wait_sec, avg_wait_sec, calls_per_minute, service_level, abandonment_rate
FROM busy ASOF JOIN buffers ON moment >= arrived_at

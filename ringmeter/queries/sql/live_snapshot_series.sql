WITH $logged_events, $buffers,
first_ticks AS (
    SELECT *, (epoch_us(arrived_at) + 999999) // 1000000 AS tick,
        coalesce(lead(tick) OVER (ORDER BY arrived_at), tick + 1) AS next_tick
    FROM buffers
),
ticks AS (SELECT *, to_timestamp(unnest(range(tick, next_tick))) AS moment FROM first_ticks),
reigns AS (
    SELECT *, lead(arrived_at) OVER (PARTITION BY agent_id ORDER BY arrived_at, event_id) AS replaced_at
    FROM incoming WHERE agent_id != ''
),
seconds AS (
    SELECT arrived_at, replaced_at, status, talk_seconds, wrap_up_seconds, to_timestamp(
        epoch_us(arrived_at) // 1000000 + unnest(range((abs(talk_seconds) + abs(wrap_up_seconds)) // 10 + 3))
    ) AS moment
    FROM reigns
),
busy AS (
    SELECT moment, count(*) FILTER ($agent_state = 'in_call') AS talking,
        count(*) FILTER ($agent_state = 'wrap_up') AS wrapping_up
    FROM seconds WHERE moment >= arrived_at AND (moment < replaced_at) IS NOT false GROUP BY 1
),
snapshots AS (
    SELECT moment, struct_pack(
        agents_available := greatest(20 - coalesce(talking + wrapping_up, 0), 0)::INT,
        agents_in_call := coalesce(talking, 0)::INT, agents_wrap_up := coalesce(wrapping_up, 0)::INT,
        longest_wait_sec, avg_wait_sec, calls_per_minute, service_level, abandonment_rate) AS figures
    FROM ticks LEFT JOIN busy USING (moment)
    QUALIFY figures IS DISTINCT FROM lag(figures) OVER (ORDER BY moment)
)
SELECT moment AS updated_at, figures.* FROM snapshots

WITH $run_rows,
counts AS (
    SELECT replace(name, 'agent_calls_', '') AS agent_id, arg_max(value, id) AS value
    FROM latest_rows WHERE time_window = '10m' AND queue_id IS NULL AND starts_with(name, 'agent_calls_')
    GROUP BY 1
)
SELECT row_number() OVER (ORDER BY value DESC, agent_id)::INT AS position, agent_id, full_name,
    round_even(value, 0)::BIGINT AS calls_count,
    0::DOUBLE AS avg_talk_time, 0::DOUBLE AS sla_percent, 0::DOUBLE AS avg_rating
FROM counts JOIN agents USING (agent_id)
QUALIFY position <= 10

WITH $handled,
scores AS (
    SELECT agent_id, full_name, primary_queue, $overall_kpis
    FROM agents LEFT JOIN handled USING (agent_id) GROUP BY ALL
),
teams AS (
    SELECT primary_queue, coalesce(avg(talk_seconds), 0) AS team_avg_talk_time
    FROM agents LEFT JOIN handled USING (agent_id) GROUP BY ALL
)
SELECT agent_id, full_name, primary_queue, calls_count, avg_talk_seconds AS avg_talk_time, sla_percent,
    transfer_rate, avg_customer_rating AS avg_rating, fcr_rate, team_avg_talk_time,
    rank() OVER (PARTITION BY primary_queue ORDER BY calls_count DESC)::INT AS team_rank
FROM scores JOIN teams USING (primary_queue)

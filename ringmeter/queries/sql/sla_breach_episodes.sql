WITH poor AS (
    SELECT queue_id, time_bucket(INTERVAL 10 MINUTES, ended_at) AS slot, count(*) AS calls,
        count(*) FILTER (status = 'abandoned') AS lost, count(*) FILTER (sla_met) AS met
    FROM calls GROUP BY 1, 2 HAVING 100 * met < 60 * calls
),
starts AS (
    SELECT queue_id, slot FROM poor EXCEPT SELECT queue_id, slot + INTERVAL 10 MINUTES FROM poor
)
SELECT queue_id, starts.slot AS episode_start, max(poor.slot) + INTERVAL 10 MINUTES AS episode_end,
    count(*)::INT AS slots, sum(calls)::BIGINT AS calls_count, sum(lost)::BIGINT AS abandoned,
    100 * sum(met) / sum(calls) AS sla_percent, min(100 * met / calls) AS worst_sla_percent
FROM poor ASOF JOIN starts USING (queue_id, slot)
GROUP BY 1, 2

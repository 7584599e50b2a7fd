WITH $logged_events, $judged,
live AS (SELECT time_bucket(INTERVAL 5 MINUTES, arrived_at) AS slot_start, $queue_kpis FROM incoming
    GROUP BY 1),
past AS (SELECT time_bucket(INTERVAL 5 MINUTES, ended_at) AS slot_start, $queue_kpis FROM firsts GROUP BY 1)
SELECT slot_start, coalesce(live.calls_count, 0) AS live_calls,
    coalesce(past.calls_count, 0) AS history_calls,
    coalesce(live.sla_percent, 0) AS live_sla_percent, coalesce(past.sla_percent, 0) AS history_sla_percent,
    coalesce(live.abandonment_rate, 0) AS live_abandonment_rate,
    coalesce(past.abandonment_rate, 0) AS history_abandonment_rate,
    live_sla_percent - history_sla_percent AS sla_gap
FROM live FULL JOIN past USING (slot_start)

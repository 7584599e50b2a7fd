WITH RECURSIVE mean_work AS (
    SELECT queue_id, avg(talk_seconds::BIGINT + hold_seconds + wrap_up_seconds) AS h
    FROM calls WHERE status IN ('completed', 'transferred') GROUP BY 1 HAVING h > 0
),
loads AS (
    SELECT queue_id, time_bucket(INTERVAL 30 MINUTES, started_at) AS interval_start, count(*) AS offered,
        offered * any_value(h) / 1800 AS a, any_value(greatest(sla_threshold_seconds, 0) / h) AS patience
    FROM calls JOIN mean_work USING (queue_id) JOIN queues USING (queue_id)
    WHERE call_type = 'inbound' GROUP BY 1, 2
),
trials AS (
    SELECT *, 0 AS n, 1::DOUBLE AS blocking, 0::DOUBLE AS level FROM loads
    UNION ALL
    SELECT * REPLACE (
        if(n > a, 1 - n * blocking / (n - a * (1 - blocking)) * exp(-(n - a) * patience), 0) AS level)
    FROM (SELECT * REPLACE (n + 1 AS n, a * blocking / (n + 1 + a * blocking) AS blocking)
          FROM trials WHERE level < 0.8)
)
SELECT queue_id, interval_start, offered, a AS load_erlangs, n AS agents_required,
    100 * level AS expected_sla_percent
FROM trials WHERE level >= 0.8

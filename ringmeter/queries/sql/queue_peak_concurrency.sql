WITH lines AS (SELECT unnest([queue_id, NULL]) AS line, started_at, ended_at FROM calls
    WHERE started_at < ended_at),
steps AS (SELECT line, unnest([started_at, ended_at]) AS moment, unnest([1, -1]) AS step FROM lines),
levels AS (SELECT *, sum(step) OVER (PARTITION BY line ORDER BY moment)::BIGINT AS open_calls FROM steps)
SELECT line AS queue_id, date_trunc('hour', moment) AS hour_start, count(*) AS calls_started,
    max(open_calls) AS peak_open, first(moment ORDER BY open_calls DESC, moment) AS peak_at
FROM levels WHERE step = 1 GROUP BY 1, 2

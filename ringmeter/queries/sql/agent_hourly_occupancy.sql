WITH $handled,
pieces AS (
    SELECT agent_id, hour_start, greatest(answered_at, hour_start) AS since,
        least(ended_at, hour_start + INTERVAL 1 HOUR) AS until
    FROM (SELECT *, unnest(range(date_trunc('hour', answered_at), ended_at, INTERVAL 1 HOUR)) AS hour_start
          FROM handled WHERE answered_at < ended_at)
),
stretches AS (
    SELECT *, sum(step) OVER in_order AS open_calls,
        epoch_us(lead(moment) OVER in_order) - epoch_us(moment) AS length
    FROM (SELECT agent_id, hour_start, unnest([since, until]) AS moment, unnest([1, -1]) AS step FROM pieces)
    WINDOW in_order AS (PARTITION BY agent_id, hour_start ORDER BY moment)
)
SELECT agent_id, hour_start, count(*) FILTER (step = 1) AS calls_count,
    sum(length) FILTER (open_calls > 0) / 1000000 AS busy_seconds, busy_seconds / 36 AS occupancy_percent
FROM stretches GROUP BY 1, 2

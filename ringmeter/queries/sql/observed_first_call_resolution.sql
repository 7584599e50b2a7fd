WITH judged AS (
    SELECT *, EXISTS (
        FROM calls n
        WHERE n.customer_phone = c.customer_phone AND n.call_id != c.call_id AND n.call_type = 'inbound'
            AND n.started_at > c.ended_at AND n.started_at <= c.ended_at + INTERVAL 24 HOURS) AS came_back
    FROM calls c WHERE status = 'completed' AND customer_phone != ''
)
SELECT ended_at::DATE AS day, queue_id, count(*) AS completed,
    count(*) FILTER (is_first_call_resolution) AS claimed, count(*) FILTER (came_back) AS repeated,
    count(*) FILTER (is_first_call_resolution AND came_back) AS claimed_but_repeated,
    100 * claimed / completed AS reported_fcr_rate,
        100 * (completed - repeated) / completed AS observed_fcr_rate
FROM judged GROUP BY 1, 2

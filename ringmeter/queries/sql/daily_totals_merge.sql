SELECT ended_at::DATE AS day, queue_id, count(*) AS calls_count, count(*) FILTER (sla_met) AS sla_met_calls,
    count(*) FILTER (status = 'abandoned') AS abandoned_calls, count(customer_rating) AS rated_calls,
    sum(wait_seconds)::BIGINT AS wait_seconds,
    sum(wait_seconds::BIGINT + talk_seconds + hold_seconds + wrap_up_seconds)::BIGINT AS handle_seconds,
    coalesce(sum(customer_rating), 0)::BIGINT AS rating_sum,
    count(DISTINCT [created_at::DATE])::INT AS increments, max(created_at) AS last_created_at
FROM calls GROUP BY ALL

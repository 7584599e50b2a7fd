count(call_id) AS calls_count,
coalesce(avg(wait_seconds), 0) AS avg_wait_seconds,
coalesce(avg(talk_seconds), 0) AS avg_talk_seconds,
coalesce(avg(wait_seconds::BIGINT + talk_seconds + hold_seconds + wrap_up_seconds), 0) AS avg_handle_time,
coalesce(avg(100 * sla_met::INT), 0) AS sla_percent,
coalesce(avg(100 * (status = 'abandoned')::INT), 0) AS abandonment_rate,
coalesce(avg(100 * (status = 'transferred')::INT), 0) AS transfer_rate,
coalesce(100 * count(*) FILTER (is_first_call_resolution)
    / nullif(count(*) FILTER (status = 'completed'), 0), 0) AS fcr_rate,
coalesce(avg(customer_rating), 0) AS avg_customer_rating,
coalesce(avg(sentiment_score), 0) AS avg_sentiment

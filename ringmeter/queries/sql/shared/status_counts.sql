$run_rows,
statuses AS (
    SELECT replace(name, 'status_', '') AS status, arg_max(value, id) AS latest,
        round_even(latest, 0)::BIGINT AS count
    FROM latest_rows WHERE time_window = '10m' AND queue_id IS NULL AND starts_with(name, 'status_')
    GROUP BY 1
),
status_counts AS (
    SELECT row_number() OVER (ORDER BY latest DESC, status)::INT AS position, status, count,
        coalesce(100 * count / nullif(sum(count) OVER (), 0), 0) AS share_percent
    FROM statuses
)

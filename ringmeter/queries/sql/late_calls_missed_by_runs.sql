WITH seen AS (
    SELECT ended_at, queue_id, list_filter(
        generate_series(time_bucket(INTERVAL 2 MINUTES, created_at), ended_at + INTERVAL 10 MINUTES,
                        INTERVAL 2 MINUTES),
        lambda beat: beat >= created_at) AS runs_10m,
        list_filter(runs_10m, lambda beat: ended_at >= beat - INTERVAL 2 MINUTES) AS runs_2m
    FROM calls WHERE created_at IS NOT NULL
)
SELECT ended_at::DATE AS day, queue_id, count(*) AS calls_count,
    count(*) FILTER (len(runs_2m) = 0) AS missed_2m, count(*) FILTER (len(runs_10m) = 0) AS missed_10m,
    count(*) FILTER (len(runs_2m) > 1) AS repeated_2m
FROM seen GROUP BY ALL

WITH $run_rows,
shown_runs AS (FROM runs WHERE time_window IN ('2m', '10m')),
reads AS (
    SELECT unnest(generate_series(
        time_bucket(INTERVAL 2 MINUTES, min(calculated_at) - INTERVAL 1 MICROSECOND),
        max(calculated_at) + INTERVAL 119999999 MICROSECONDS, INTERVAL 2 MINUTES)) AS read_at
    FROM shown_runs
),
found AS (
    SELECT read_at, time_window, max(calculated_at) AS calculated_at
    FROM reads JOIN shown_runs ON calculated_at <= read_at GROUP BY ALL
)
SELECT read_at, time_window, name, value, calculated_at, epoch(read_at - calculated_at) AS age_seconds,
    false AS is_default
FROM found JOIN run_rows USING (time_window, calculated_at)
WHERE queue_id IS NULL AND list_contains($kpi_names, name)
UNION ALL
SELECT read_at, time_window, unnest($kpi_names), 0, read_at, 0, true
FROM (SELECT read_at, $windows FROM reads ANTI JOIN found USING (read_at))

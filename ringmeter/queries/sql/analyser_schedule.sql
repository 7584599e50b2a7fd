WITH seen AS (
    SELECT *, time_bucket(INTERVAL 2 MINUTES, created_at + INTERVAL 119999999 MICROSECONDS) AS first_beat
    FROM calls
),
times AS (
    SELECT unnest(generate_series(greatest(min(first_beat), max(first_beat) - INTERVAL 1 HOUR),
                                  max(first_beat), INTERVAL 2 MINUTES)) AS calculated_at
    FROM seen
),
beats AS (SELECT calculated_at, $windows FROM times),
counted AS (FROM beats LEFT JOIN calls ON created_at <= calculated_at AND ended_at >= calculated_at - span)
$metric_rows

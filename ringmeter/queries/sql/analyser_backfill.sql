WITH nearby AS (
    SELECT ended_at, unnest(generate_series(time_bucket(INTERVAL 2 MINUTES, ended_at),
                                            ended_at + INTERVAL 10 MINUTES, INTERVAL 2 MINUTES)) AS beat
    FROM calls
),
beats AS (SELECT DISTINCT beat AS calculated_at, $windows FROM nearby WHERE beat >= ended_at),
counted AS (FROM beats LEFT JOIN calls ON ended_at BETWEEN calculated_at - span AND calculated_at)
$metric_rows

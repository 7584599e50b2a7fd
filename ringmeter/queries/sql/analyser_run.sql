WITH beats AS (SELECT max(created_at) AS calculated_at, $windows FROM calls),
counted AS (FROM beats LEFT JOIN calls ON ended_at >= calculated_at - span)
$metric_rows

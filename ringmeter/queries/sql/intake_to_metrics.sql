WITH $request_events, $new_calls,
history AS (FROM calls UNION ALL BY NAME FROM new_calls),
beats AS (SELECT max(created_at) AS calculated_at, $windows FROM history),
counted AS (FROM beats LEFT JOIN history ON ended_at >= calculated_at - span)
$metric_rows

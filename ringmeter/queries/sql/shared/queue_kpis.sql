count(*) AS calls_count, avg(wait_seconds) AS avg_wait_seconds,
$sla_percent AS sla_percent, $abandonment_rate AS abandonment_rate

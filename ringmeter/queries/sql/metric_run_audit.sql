WITH audited AS (FROM global_metrics),
$run_findings

WITH audited AS (FROM restored_metrics),
$run_findings

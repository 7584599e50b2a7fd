WITH $status_counts
FROM status_counts

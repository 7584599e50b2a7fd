SELECT ended_at::DATE AS day, queue_id, $overall_kpis
FROM calls GROUP BY CUBE (day, queue_id)

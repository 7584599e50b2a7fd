WITH $status_counts
SELECT *,
    if(status IN ('completed', 'abandoned', 'transferred', 'voicemail'), upper(status[1]) || status[2:],
        status)
        AS label,
    label || ' ' || floor(share_percent + 0.5)::BIGINT || '%' AS caption
FROM status_counts

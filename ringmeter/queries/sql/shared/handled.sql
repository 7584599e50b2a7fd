handled AS (FROM calls WHERE status IN ('completed', 'transferred') AND agent_id IS NOT NULL)

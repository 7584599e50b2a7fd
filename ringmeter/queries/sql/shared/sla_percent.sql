coalesce(100 * count(*) FILTER (sla_met) / nullif(count(*), 0), 0)

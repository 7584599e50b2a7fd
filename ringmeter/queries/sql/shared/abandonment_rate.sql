coalesce(100 * count(*) FILTER (status = 'abandoned') / nullif(count(*), 0), 0)

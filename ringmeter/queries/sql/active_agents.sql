SELECT row_number() OVER (ORDER BY full_name, agent_id) AS position, agent_id, full_name, email,
    primary_queue, skills, strftime(hire_date, '%Y-%m-%d') AS hire_date, is_active
FROM agents WHERE is_active

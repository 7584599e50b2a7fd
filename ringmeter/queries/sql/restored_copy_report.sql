WITH some_calls AS (FROM restored_calls), some_agents AS (FROM restored_agents),
some_queues AS (FROM restored_queues), some_metrics AS (FROM restored_metrics),
$violations

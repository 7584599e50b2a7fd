WITH some_calls AS (FROM calls), some_agents AS (FROM agents), some_queues AS (FROM queues),
some_metrics AS (FROM global_metrics),
$violations

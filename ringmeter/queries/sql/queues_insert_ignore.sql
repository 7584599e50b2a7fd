WITH $added_queues
FROM added_queues UNION ALL BY NAME FROM queues

WITH $logged_events, $buffers,
polls AS (SELECT DISTINCT to_timestamp(epoch_us(arrived_at) // 1000000 + unnest(range(32))) AS poll
    FROM buffers)
SELECT arrived_at AS updated_at, buffer_size, service_level, min(poll) AS first_read_at,
    max(poll) AS last_read_at, count(*)::INT AS reads
FROM polls ASOF JOIN buffers ON poll >= arrived_at
WHERE epoch_us(poll) - epoch_us(arrived_at) < 30000000
GROUP BY ALL

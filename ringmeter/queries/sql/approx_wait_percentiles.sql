WITH times AS (
    SELECT ended_at::DATE AS day, queue_id, unnest(['wait', 'handle']) AS measure,
        unnest([wait_seconds, wait_seconds::BIGINT + talk_seconds + hold_seconds + wrap_up_seconds]) AS seconds
    FROM calls
),
sorted AS (
    SELECT day, queue_id, measure, count(*) AS n, list_sort(list(seconds)) AS ascending
    FROM times GROUP BY measure, ROLLUP (queue_id, day)
)
SELECT day, queue_id, measure, n AS calls_count, ascending[(50 * n + 99) // 100] AS p50,
    ascending[(90 * n + 99) // 100] AS p90, ascending[(99 * n + 99) // 100] AS p99,
        ascending[n] AS max_seconds
FROM sorted

WITH $handled,
timed AS (FROM handled WHERE answered_at < ended_at)
SELECT c.call_id, c.agent_id, count(*) AS open_calls,
    first(o.call_id ORDER BY o.ended_at DESC, o.call_id) AS other_call_id,
    max(epoch(least(c.ended_at, o.ended_at) - c.answered_at)) AS overlap_seconds
FROM timed c JOIN timed o ON o.agent_id = c.agent_id AND o.ended_at > c.answered_at
    AND (o.answered_at, o.call_id) < (c.answered_at, c.call_id)
GROUP BY 1, 2

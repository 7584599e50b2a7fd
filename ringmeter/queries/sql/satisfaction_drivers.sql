WITH pairs AS (
    SELECT queue_id, customer_rating AS y,
        unnest(['wait_seconds', 'hold_seconds', 'talk_seconds', 'sentiment_score']) AS factor,
        unnest([wait_seconds, hold_seconds, talk_seconds, sentiment_score]) AS x
    FROM calls WHERE customer_rating IS NOT NULL
),
fits AS (
    SELECT queue_id, factor, count(x) AS pairs,
        CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1
            THEN corr(y, x) END AS r,
        CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS b
    FROM pairs GROUP BY factor, ROLLUP (queue_id)
)
SELECT queue_id, factor, pairs, if(abs(r) < 1e-12, 0, r) AS correlation, if(abs(b) < 1e-12, 0, b) AS slope
FROM fits

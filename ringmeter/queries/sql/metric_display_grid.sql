WITH $run_rows,
lines AS (
    SELECT unnest(range(1, 11))::INT AS position, unnest($kpi_names) AS name,
        unnest([0, 0, 0, 0, 1, 1, 1, 1, 1, 2]) AS decimals,
        unnest(['', ' s', ' s', ' s', '%', '%', '%', '%', ' of 5', '']) AS unit
),
cells AS (
    SELECT position, name, decimals, unit, time_window, if(EXISTS (FROM runs), value, 0) AS value
    FROM (SELECT *, $windows FROM lines)
    LEFT JOIN (FROM latest_rows WHERE queue_id IS NULL) USING (time_window, name)
),
shown AS (
    -- printf gives a double's exact digits. Whole numbers take halves upward, decimals away from zero.
    SELECT *, printf('%.25f', value)::DECIMAL(38, 25) AS exact,
        CASE decimals WHEN 0 THEN floor(exact + 0.5)::BIGINT::TEXT
            WHEN 1 THEN if(value < 0, '-', '') || round(abs(exact), 1)
            ELSE if(value < 0, '-', '') || round(abs(exact), 2) END AS digits,
        coalesce(digits || unit, '—') AS text
    FROM cells
)
SELECT position, name,
    max(value) FILTER (time_window = '2m') AS value_2m, max(value) FILTER (time_window = '10m') AS value_10m,
    max(text) FILTER (time_window = '2m') AS text_2m, max(text) FILTER (time_window = '10m') AS text_10m
FROM shown GROUP BY ALL

WITH paths AS (SELECT status, string_split(ivr_path, '>') AS steps FROM calls WHERE ivr_path != ''),
reached AS (
    SELECT steps[:depth] AS taken, count(*) AS reached, count(*) FILTER (depth = len(steps)) AS left_menu,
        count(*) FILTER (status = 'abandoned') AS abandoned,
            count(*) FILTER (status = 'transferred') AS transferred
    FROM (SELECT *, unnest(range(len(steps) + 1)) AS depth FROM paths) GROUP BY 1
)
SELECT array_to_string(c.taken, '>') AS prefix, len(c.taken)::INT AS depth, c.* EXCLUDE (taken),
    100 * c.reached / p.reached AS parent_share_percent
FROM reached c JOIN reached p ON p.taken = array_pop_back(c.taken)
WHERE len(c.taken) > 0

-- Outcome of every row of each feed: repeated_key, unmatched, label_mismatch or clean.
WITH a AS (
    SELECT application_id, 'd' AS f, label FROM demographics
    UNION ALL SELECT application_id, 'b', label FROM bureau
),
k AS (
    SELECT application_id,
           count(*) FILTER (WHERE f = 'd') AS n_d, count(*) FILTER (WHERE f = 'b') AS n_b,
           max(label) FILTER (WHERE f = 'd') AS l_d, max(label) FILTER (WHERE f = 'b') AS l_b
    FROM a GROUP BY 1
),
o AS (
    SELECT n_d, n_b,
           CASE WHEN n_d > 1 THEN 'repeated_key' WHEN n_b = 0 THEN 'unmatched'
                WHEN n_b = 1 AND l_d IS DISTINCT FROM l_b THEN 'label_mismatch' ELSE 'clean' END AS od,
           CASE WHEN n_b > 1 THEN 'repeated_key' WHEN n_d = 0 THEN 'unmatched'
                WHEN n_d = 1 AND l_d IS DISTINCT FROM l_b THEN 'label_mismatch' ELSE 'clean' END AS ob
    FROM k
)
SELECT 'demographics' AS feed, od AS outcome, CAST(sum(n_d) AS BIGINT) AS rows FROM o WHERE n_d > 0 GROUP BY od
UNION ALL
SELECT 'bureau', ob, CAST(sum(n_b) AS BIGINT) FROM o WHERE n_b > 0 GROUP BY ob

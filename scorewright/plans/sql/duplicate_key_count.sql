-- Rows, distinct keys, surplus and repeated keys per raw feed.
WITH k AS (
    SELECT 'demographics' AS table_name, application_id, count(*) AS n FROM demographics GROUP BY 2
    UNION ALL
    SELECT 'bureau', application_id, count(*) FROM bureau GROUP BY 2
)
SELECT table_name, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_keys,
       CAST(sum(n) - count(*) AS BIGINT) AS surplus, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys
FROM k GROUP BY table_name

-- Each education value's share of its label group.
WITH c AS (SELECT label, education, count(*) AS n FROM ({{application_base}}) GROUP BY 1, 2)
SELECT label, education, CAST(n AS BIGINT) AS n, 100.0 * n / sum(n) OVER (PARTITION BY label) AS pct FROM c

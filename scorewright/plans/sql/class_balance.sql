-- Counts, shares and rounded percents of goods and bads among accepted applicants.
WITH c AS (SELECT label, count(*) AS n FROM ({{application_base}}) WHERE label IS NOT NULL GROUP BY 1)
SELECT label, CAST(n AS BIGINT) AS n, n / sum(n) OVER () AS share,
       round_even(100.0 * n / sum(n) OVER (), 2) AS pct
FROM c

-- Count and percent of all applicants per value of each text feature.
WITH l AS (FROM (SELECT gender, marital_status, education, profession, residence_type FROM ({{application_base}}))
           UNPIVOT INCLUDE NULLS (value FOR feature IN (gender, marital_status, education, profession, residence_type))),
c AS (SELECT feature, value, count(*) AS n FROM l GROUP BY 1, 2)
SELECT feature, value, CAST(n AS BIGINT) AS n, 100.0 * n / sum(n) OVER (PARTITION BY feature) AS pct FROM c

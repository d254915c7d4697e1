-- Distinct lower-cased values per demographic text column, plus one for NULL.
WITH x AS (SELECT CASE WHEN gender IN ('NA', '', ' ') THEN NULL ELSE gender END AS gender, CASE WHEN marital_status IN ('NA', '', ' ') THEN NULL ELSE marital_status END AS marital_status, CASE WHEN education IN ('NA', '', ' ') THEN NULL ELSE education END AS education, CASE WHEN profession IN ('NA', '', ' ') THEN NULL ELSE profession END AS profession, CASE WHEN residence_type IN ('NA', '', ' ') THEN NULL ELSE residence_type END AS residence_type FROM demographics),
l AS (FROM x UNPIVOT INCLUDE NULLS (value FOR column_name IN (gender, marital_status, education, profession, residence_type)))
SELECT column_name, CAST(count(DISTINCT lower(value)) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values
FROM l GROUP BY column_name

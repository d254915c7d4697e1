-- Null cells per column of each raw feed (text tokens count as NULL), with the table total.
WITH x_demographics AS (SELECT CAST(application_id AS VARCHAR) AS application_id, CAST(age AS VARCHAR) AS age, CASE WHEN gender IN ('NA', '', ' ') THEN NULL ELSE gender END AS gender, CASE WHEN marital_status IN ('NA', '', ' ') THEN NULL ELSE marital_status END AS marital_status, CAST(dependents AS VARCHAR) AS dependents, CAST(income AS VARCHAR) AS income, CASE WHEN education IN ('NA', '', ' ') THEN NULL ELSE education END AS education, CASE WHEN profession IN ('NA', '', ' ') THEN NULL ELSE profession END AS profession, CASE WHEN residence_type IN ('NA', '', ' ') THEN NULL ELSE residence_type END AS residence_type, CAST(months_in_residence AS VARCHAR) AS months_in_residence, CAST(months_in_company AS VARCHAR) AS months_in_company, CAST(label AS VARCHAR) AS label, CAST(applied_at AS VARCHAR) AS applied_at, CAST(loaded_at AS VARCHAR) AS loaded_at FROM demographics),
n_demographics AS (SELECT 'demographics' AS table_name, column_name, CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS nulls
    FROM (FROM x_demographics UNPIVOT INCLUDE NULLS (v FOR column_name IN (application_id, age, gender, marital_status, dependents, income, education, profession, residence_type, months_in_residence, months_in_company, label, applied_at, loaded_at))) GROUP BY 2),
x_bureau AS (SELECT CAST(application_id AS VARCHAR) AS application_id, CAST(dpd90_6m AS VARCHAR) AS dpd90_6m, CAST(dpd60_6m AS VARCHAR) AS dpd60_6m, CAST(dpd30_6m AS VARCHAR) AS dpd30_6m, CAST(dpd90_12m AS VARCHAR) AS dpd90_12m, CAST(dpd60_12m AS VARCHAR) AS dpd60_12m, CAST(dpd30_12m AS VARCHAR) AS dpd30_12m, CAST(utilization AS VARCHAR) AS utilization, CAST(trades_6m AS VARCHAR) AS trades_6m, CAST(trades_12m AS VARCHAR) AS trades_12m, CAST(pl_trades_6m AS VARCHAR) AS pl_trades_6m, CAST(pl_trades_12m AS VARCHAR) AS pl_trades_12m, CAST(inquiries_6m AS VARCHAR) AS inquiries_6m, CAST(inquiries_12m AS VARCHAR) AS inquiries_12m, CAST(home_loan AS VARCHAR) AS home_loan, CAST(balance AS VARCHAR) AS balance, CAST(total_trades AS VARCHAR) AS total_trades, CAST(auto_loan AS VARCHAR) AS auto_loan, CAST(label AS VARCHAR) AS label, CAST(pulled_at AS VARCHAR) AS pulled_at FROM bureau),
n_bureau AS (SELECT 'bureau' AS table_name, column_name, CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS nulls
    FROM (FROM x_bureau UNPIVOT INCLUDE NULLS (v FOR column_name IN (application_id, dpd90_6m, dpd60_6m, dpd30_6m, dpd90_12m, dpd60_12m, dpd30_12m, utilization, trades_6m, trades_12m, pl_trades_6m, pl_trades_12m, inquiries_6m, inquiries_12m, home_loan, balance, total_trades, auto_loan, label, pulled_at))) GROUP BY 2),
d AS (SELECT * FROM n_demographics UNION ALL SELECT * FROM n_bureau)
SELECT table_name, column_name, nulls, nulls > 0 AS has_null,
       CAST(sum(nulls) OVER (PARTITION BY table_name) AS BIGINT) AS table_nulls
FROM d

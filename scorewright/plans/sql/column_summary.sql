-- Min, quartiles, mean, max and nulls of every numeric column of both feeds.
WITH xd AS (SELECT CAST(application_id AS DOUBLE) AS application_id, CAST(age AS DOUBLE) AS age, CAST(dependents AS DOUBLE) AS dependents, CAST(income AS DOUBLE) AS income, CAST(months_in_residence AS DOUBLE) AS months_in_residence, CAST(months_in_company AS DOUBLE) AS months_in_company, CAST(label AS DOUBLE) AS label FROM demographics),
xb AS (SELECT CAST(application_id AS DOUBLE) AS application_id, CAST(dpd90_6m AS DOUBLE) AS dpd90_6m, CAST(dpd60_6m AS DOUBLE) AS dpd60_6m, CAST(dpd30_6m AS DOUBLE) AS dpd30_6m, CAST(dpd90_12m AS DOUBLE) AS dpd90_12m, CAST(dpd60_12m AS DOUBLE) AS dpd60_12m, CAST(dpd30_12m AS DOUBLE) AS dpd30_12m, CAST(utilization AS DOUBLE) AS utilization, CAST(trades_6m AS DOUBLE) AS trades_6m, CAST(trades_12m AS DOUBLE) AS trades_12m, CAST(pl_trades_6m AS DOUBLE) AS pl_trades_6m, CAST(pl_trades_12m AS DOUBLE) AS pl_trades_12m, CAST(inquiries_6m AS DOUBLE) AS inquiries_6m, CAST(inquiries_12m AS DOUBLE) AS inquiries_12m, CAST(home_loan AS DOUBLE) AS home_loan, CAST(balance AS DOUBLE) AS balance, CAST(total_trades AS DOUBLE) AS total_trades, CAST(auto_loan AS DOUBLE) AS auto_loan, CAST(label AS DOUBLE) AS label FROM bureau),
l AS (
    SELECT 'demographics' AS table_name, column_name, v FROM (FROM xd UNPIVOT INCLUDE NULLS (v FOR column_name IN (application_id, age, dependents, income, months_in_residence, months_in_company, label)))
    UNION ALL
    SELECT 'bureau', column_name, v FROM (FROM xb UNPIVOT INCLUDE NULLS (v FOR column_name IN (application_id, dpd90_6m, dpd60_6m, dpd30_6m, dpd90_12m, dpd60_12m, dpd30_12m, utilization, trades_6m, trades_12m, pl_trades_6m, pl_trades_12m, inquiries_6m, inquiries_12m, home_loan, balance, total_trades, auto_loan, label)))
)
SELECT table_name, column_name, min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
       avg(v) AS mean, quantile_cont(v, 0.75) AS q3, max(v) AS max,
       CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS nulls
FROM l GROUP BY 1, 2

-- Quartiles, whiskers within 1.5 IQR and outlier counts per numeric feature and label.
WITH l AS (FROM (SELECT label, CAST(age AS DOUBLE) AS age, CAST(dependents AS DOUBLE) AS dependents, CAST(income AS DOUBLE) AS income, CAST(months_in_residence AS DOUBLE) AS months_in_residence, CAST(months_in_company AS DOUBLE) AS months_in_company, CAST(dpd90_6m AS DOUBLE) AS dpd90_6m, CAST(dpd60_6m AS DOUBLE) AS dpd60_6m, CAST(dpd30_6m AS DOUBLE) AS dpd30_6m, CAST(dpd90_12m AS DOUBLE) AS dpd90_12m, CAST(dpd60_12m AS DOUBLE) AS dpd60_12m, CAST(dpd30_12m AS DOUBLE) AS dpd30_12m, CAST(utilization AS DOUBLE) AS utilization, CAST(trades_6m AS DOUBLE) AS trades_6m, CAST(trades_12m AS DOUBLE) AS trades_12m, CAST(pl_trades_6m AS DOUBLE) AS pl_trades_6m, CAST(pl_trades_12m AS DOUBLE) AS pl_trades_12m, CAST(inquiries_6m AS DOUBLE) AS inquiries_6m, CAST(inquiries_12m AS DOUBLE) AS inquiries_12m, CAST(home_loan AS DOUBLE) AS home_loan, CAST(balance AS DOUBLE) AS balance, CAST(total_trades AS DOUBLE) AS total_trades, CAST(auto_loan AS DOUBLE) AS auto_loan FROM ({{application_base}}))
           UNPIVOT (value FOR feature IN (age, dependents, income, months_in_residence, months_in_company, dpd90_6m, dpd60_6m, dpd30_6m, dpd90_12m, dpd60_12m, dpd30_12m, utilization, trades_6m, trades_12m, pl_trades_6m, pl_trades_12m, inquiries_6m, inquiries_12m, home_loan, balance, total_trades, auto_loan))),
q AS (SELECT feature, label, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM l GROUP BY 1, 2)
SELECT q.feature, q.label, q1, median, q3, q3 - q1 AS iqr,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       CAST(count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers
FROM l JOIN q ON l.feature = q.feature AND l.label IS NOT DISTINCT FROM q.label
GROUP BY q.feature, q.label, q1, median, q3

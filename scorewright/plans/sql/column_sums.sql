-- Strict (NULL if any NULL) and null-skipping totals of the bureau integer columns.
WITH x AS (SELECT CAST(dpd90_6m AS BIGINT) AS dpd90_6m, CAST(dpd60_6m AS BIGINT) AS dpd60_6m, CAST(dpd30_6m AS BIGINT) AS dpd30_6m, CAST(dpd90_12m AS BIGINT) AS dpd90_12m, CAST(dpd60_12m AS BIGINT) AS dpd60_12m, CAST(dpd30_12m AS BIGINT) AS dpd30_12m, CAST(utilization AS BIGINT) AS utilization, CAST(trades_6m AS BIGINT) AS trades_6m, CAST(trades_12m AS BIGINT) AS trades_12m, CAST(pl_trades_6m AS BIGINT) AS pl_trades_6m, CAST(pl_trades_12m AS BIGINT) AS pl_trades_12m, CAST(inquiries_6m AS BIGINT) AS inquiries_6m, CAST(inquiries_12m AS BIGINT) AS inquiries_12m, CAST(home_loan AS BIGINT) AS home_loan, CAST(balance AS BIGINT) AS balance, CAST(total_trades AS BIGINT) AS total_trades, CAST(auto_loan AS BIGINT) AS auto_loan, CAST(label AS BIGINT) AS label FROM bureau)
SELECT column_name,
       CASE WHEN count(*) FILTER (WHERE v IS NULL) = 0 THEN CAST(sum(v) AS BIGINT) END AS sum_strict,
       CAST(sum(v) AS BIGINT) AS sum_skip
FROM (FROM x UNPIVOT INCLUDE NULLS (v FOR column_name IN (dpd90_6m, dpd60_6m, dpd30_6m, dpd90_12m, dpd60_12m, dpd30_12m, utilization, trades_6m, trades_12m, pl_trades_6m, pl_trades_12m, inquiries_6m, inquiries_12m, home_loan, balance, total_trades, auto_loan, label)))
GROUP BY column_name

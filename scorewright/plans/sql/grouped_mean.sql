-- Mean of y per value of x and label for the charted pairs.
WITH b AS ({{application_base}}),
l AS (SELECT 'utilization:pl_trades_12m' AS pair, CAST(utilization AS DOUBLE) AS x, label, CAST(pl_trades_12m AS DOUBLE) AS y FROM b
    UNION ALL SELECT 'dpd90_6m:utilization' AS pair, CAST(dpd90_6m AS DOUBLE) AS x, label, CAST(utilization AS DOUBLE) AS y FROM b
    UNION ALL SELECT 'total_trades:balance' AS pair, CAST(total_trades AS DOUBLE) AS x, label, CAST(balance AS DOUBLE) AS y FROM b
    UNION ALL SELECT 'income:balance' AS pair, CAST(income AS DOUBLE) AS x, label, CAST(balance AS DOUBLE) AS y FROM b
    UNION ALL SELECT 'income:utilization' AS pair, CAST(income AS DOUBLE) AS x, label, CAST(utilization AS DOUBLE) AS y FROM b
    UNION ALL SELECT 'income:dpd90_6m' AS pair, CAST(income AS DOUBLE) AS x, label, CAST(dpd90_6m AS DOUBLE) AS y FROM b
    UNION ALL SELECT 'income:inquiries_12m' AS pair, CAST(income AS DOUBLE) AS x, label, CAST(inquiries_12m AS DOUBLE) AS y FROM b
    UNION ALL SELECT 'dependents:income' AS pair, CAST(dependents AS DOUBLE) AS x, label, CAST(income AS DOUBLE) AS y FROM b
    UNION ALL SELECT 'inquiries_12m:total_trades' AS pair, CAST(inquiries_12m AS DOUBLE) AS x, label, CAST(total_trades AS DOUBLE) AS y FROM b)
SELECT pair, x, label, CAST(count(*) AS BIGINT) AS n, avg(y) AS mean_y FROM l GROUP BY 1, 2, 3

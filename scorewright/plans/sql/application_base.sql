-- Clean modelling base: both feeds without repeated keys, joined on key and
-- label (NULL matches NULL), with floors, markers and median fills applied.
WITH d0 AS (
    SELECT application_id, age,
           CASE WHEN gender IN ('NA', '', ' ') THEN NULL ELSE gender END AS gender,
           CASE WHEN marital_status IN ('NA', '', ' ') THEN NULL ELSE marital_status END AS marital_status,
           dependents, income,
           CASE WHEN education IN ('NA', '', ' ') THEN NULL ELSE education END AS education,
           CASE WHEN profession IN ('NA', '', ' ') THEN NULL ELSE profession END AS profession,
           CASE WHEN residence_type IN ('NA', '', ' ') THEN NULL ELSE residence_type END AS residence_type,
           months_in_residence, months_in_company, label
    FROM demographics
),
d1 AS (
    SELECT * FROM d0
    WHERE application_id IN (SELECT application_id FROM d0 GROUP BY 1 HAVING count(*) = 1)
),
b1 AS (
    SELECT * FROM bureau
    WHERE application_id IN (SELECT application_id FROM bureau GROUP BY 1 HAVING count(*) = 1)
),
d AS (
    SELECT application_id,
           CASE WHEN age < 18 THEN 18 ELSE age END AS age,
           coalesce(gender, 'M') AS gender,
           coalesce(marital_status, 'Married') AS marital_status,
           coalesce(CAST(dependents AS DOUBLE), (SELECT quantile_cont(dependents, 0.5) FROM d1)) AS dependents,
           CASE WHEN income < 0 THEN 0.0 ELSE income END AS income,
           coalesce(education, 'Not Captured') AS education,
           coalesce(profession, 'SAL') AS profession,
           coalesce(residence_type, 'Rented') AS residence_type,
           months_in_residence, months_in_company, label
    FROM d1
),
b AS (
    SELECT application_id AS bk, label AS bl,
           dpd90_6m, dpd60_6m, dpd30_6m, dpd90_12m, dpd60_12m, dpd30_12m,
           coalesce(utilization, 199) AS utilization,
           coalesce(CAST(trades_6m AS DOUBLE), (SELECT quantile_cont(trades_6m, 0.5) FROM b1)) AS trades_6m,
           trades_12m, pl_trades_6m, pl_trades_12m, inquiries_6m, inquiries_12m,
           coalesce(home_loan, 99) AS home_loan,
           coalesce(balance, 0) AS balance,
           total_trades, auto_loan
    FROM b1
)
SELECT d.application_id, age, gender, marital_status, dependents, income, education, profession,
       residence_type, months_in_residence, months_in_company,
       dpd90_6m, dpd60_6m, dpd30_6m, dpd90_12m, dpd60_12m, dpd30_12m, utilization, trades_6m,
       trades_12m, pl_trades_6m, pl_trades_12m, inquiries_6m, inquiries_12m, home_loan, balance,
       total_trades, auto_loan, d.label
FROM d JOIN b ON d.application_id = b.bk AND d.label IS NOT DISTINCT FROM b.bl

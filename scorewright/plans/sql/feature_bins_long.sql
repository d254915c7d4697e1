-- Long form of the feature bins: one row per application and feature.
-- Numeric features take the right-closed interval (a,b] of consecutive breaks
-- holding the value; text features are their own bins.
WITH base AS ({{application_base}}),
num AS (
    FROM (SELECT application_id, label, CAST(age AS DOUBLE) AS age, CAST(dependents AS DOUBLE) AS dependents, CAST(income AS DOUBLE) AS income, CAST(months_in_residence AS DOUBLE) AS months_in_residence, CAST(months_in_company AS DOUBLE) AS months_in_company, CAST(dpd90_6m AS DOUBLE) AS dpd90_6m, CAST(dpd60_6m AS DOUBLE) AS dpd60_6m, CAST(dpd30_6m AS DOUBLE) AS dpd30_6m, CAST(dpd90_12m AS DOUBLE) AS dpd90_12m, CAST(dpd60_12m AS DOUBLE) AS dpd60_12m, CAST(dpd30_12m AS DOUBLE) AS dpd30_12m, CAST(utilization AS DOUBLE) AS utilization, CAST(trades_6m AS DOUBLE) AS trades_6m, CAST(trades_12m AS DOUBLE) AS trades_12m, CAST(pl_trades_6m AS DOUBLE) AS pl_trades_6m, CAST(pl_trades_12m AS DOUBLE) AS pl_trades_12m, CAST(inquiries_6m AS DOUBLE) AS inquiries_6m, CAST(inquiries_12m AS DOUBLE) AS inquiries_12m, CAST(home_loan AS DOUBLE) AS home_loan, CAST(balance AS DOUBLE) AS balance, CAST(total_trades AS DOUBLE) AS total_trades, CAST(auto_loan AS DOUBLE) AS auto_loan FROM base)
    UNPIVOT INCLUDE NULLS (v FOR feature IN (age, dependents, income, months_in_residence, months_in_company, dpd90_6m, dpd60_6m, dpd30_6m, dpd90_12m, dpd60_12m, dpd30_12m, utilization, trades_6m, trades_12m, pl_trades_6m, pl_trades_12m, inquiries_6m, inquiries_12m, home_loan, balance, total_trades, auto_loan))
),
txt AS (
    FROM (SELECT application_id, label, gender, marital_status, education, profession, residence_type FROM base)
    UNPIVOT INCLUDE NULLS (bin FOR feature IN (gender, marital_status, education, profession, residence_type))
)
SELECT n.application_id, n.label, n.feature,
       (SELECT '(' || CASE WHEN b.breaks[i] = floor(b.breaks[i]) THEN CAST(CAST(b.breaks[i] AS BIGINT) AS VARCHAR) ELSE CAST(b.breaks[i] AS VARCHAR) END || ',' || CASE WHEN b.breaks[i + 1] = floor(b.breaks[i + 1]) THEN CAST(CAST(b.breaks[i + 1] AS BIGINT) AS VARCHAR) ELSE CAST(b.breaks[i + 1] AS VARCHAR) END || ']'
        FROM range(1, len(b.breaks)) r(i)
        WHERE b.breaks[i] < n.v AND n.v <= b.breaks[i + 1]) AS bin
FROM num n JOIN feature_breaks b ON b.feature = n.feature
UNION ALL
SELECT application_id, label, feature, bin FROM txt

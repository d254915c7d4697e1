-- Sweep cut-offs where sensitivity and specificity differ by under 0.01, plus the closest one.
WITH r AS (
    SELECT *, abs(sensitivity - specificity) AS gap FROM ({{cutoff_sweep}})
    WHERE sensitivity IS NOT NULL AND specificity IS NOT NULL
),
k AS (SELECT *, row_number() OVER (ORDER BY gap, cutoff) AS rn FROM r)
SELECT i, cutoff, sensitivity, specificity, gap, gap < 0.01 AS within, rn = 1 AS closest
FROM k WHERE gap < 0.01 OR rn = 1

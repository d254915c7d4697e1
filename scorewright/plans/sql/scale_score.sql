-- Stand-in default probability per application and its points:
-- 400 points at good-to-bad odds of 10, 20 more per doubling.
WITH base AS ({{application_base}}),
p AS (
    SELECT application_id, label,
           CASE WHEN label IS NULL THEN 'reject' ELSE 'accepted' END AS population,
           round(1.0::DOUBLE / (1.0::DOUBLE + exp(-((-3500.0::DOUBLE + 350 * dpd30_12m + 3 * utilization - 8 * income) / 1000.0::DOUBLE))), 6) AS p_bad
    FROM base
)
SELECT application_id, label, population, p_bad,
       CASE WHEN p_bad IS NULL THEN NULL
            WHEN p_bad <= 0 THEN 'inf'::DOUBLE
            WHEN p_bad >= 1 THEN '-inf'::DOUBLE
            ELSE (400 - (20 / ln(2)) * ln(10)) + (20 / ln(2)) * ln((1 - p_bad) / p_bad) END AS score
FROM p

-- Latest pair per application scored with the stand-in formula on raw values.
WITH p AS (
    SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY loaded_at DESC, pulled_at DESC,
        age NULLS FIRST, income NULLS FIRST, dpd30_12m NULLS FIRST, utilization NULLS FIRST) AS rn
    FROM ({{stream_feed_join}})
),
s AS (
    SELECT application_id, label,
           round(1.0::DOUBLE / (1.0::DOUBLE + exp(-((-3500.0::DOUBLE + 350 * dpd30_12m + 3 * coalesce(utilization, 199)
                 - 8 * CASE WHEN income < 0 THEN 0.0 ELSE income END) / 1000.0::DOUBLE))), 6) AS p_bad
    FROM p WHERE rn = 1
),
c AS (
    SELECT *, CASE WHEN p_bad IS NULL THEN NULL WHEN p_bad <= 0 THEN 'inf'::DOUBLE WHEN p_bad >= 1 THEN '-inf'::DOUBLE
                   ELSE (400 - (20 / ln(2)) * ln(10)) + (20 / ln(2)) * ln((1 - p_bad) / p_bad) END AS score
    FROM s
)
SELECT application_id, label, p_bad, score,
       CASE WHEN p_bad IS NULL THEN NULL WHEN score > 400 THEN 'approve' ELSE 'decline' END AS decision
FROM c

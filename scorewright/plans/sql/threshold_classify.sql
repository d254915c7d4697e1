-- Class 1 when the stand-in p_bad reaches 0.05.
SELECT application_id, p_bad, CAST(CASE WHEN p_bad IS NULL THEN NULL WHEN p_bad >= 0.05 THEN 1 ELSE 0 END AS INTEGER) AS prediction
FROM ({{scale_score}})

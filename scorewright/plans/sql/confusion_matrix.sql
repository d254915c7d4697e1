-- Confusion counts of the stand-in score at cut-off 0.05, bad as positive.
SELECT CAST(count(*) FILTER (WHERE label = 0 AND p_bad < 0.05) AS BIGINT) AS tn,
       CAST(count(*) FILTER (WHERE label = 1 AND p_bad < 0.05) AS BIGINT) AS fn,
       CAST(count(*) FILTER (WHERE label = 0 AND p_bad >= 0.05) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE label = 1 AND p_bad >= 0.05) AS BIGINT) AS tp
FROM ({{scale_score}}) WHERE label IS NOT NULL AND p_bad IS NOT NULL

-- ROC points of the stand-in score: +inf start, then each distinct score.
WITH s AS (SELECT label, p_bad FROM ({{scale_score}}) WHERE label IS NOT NULL AND p_bad IS NOT NULL),
t AS (SELECT count(*) FILTER (WHERE label = 1) AS bb, count(*) FILTER (WHERE label = 0) AS gg FROM s),
d AS (SELECT DISTINCT p_bad AS threshold FROM s)
SELECT 'inf'::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
UNION ALL
SELECT d.threshold,
       (SELECT count(*) FROM s WHERE label = 0 AND p_bad >= d.threshold) / (SELECT gg FROM t) AS fpr,
       (SELECT count(*) FROM s WHERE label = 1 AND p_bad >= d.threshold) / (SELECT bb FROM t) AS tpr
FROM d

-- Bads strictly below and goods strictly above each whole-point cut-off.
WITH s AS (SELECT label, score FROM ({{scale_score}}) WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)),
b AS (SELECT CAST(floor(min(score) FILTER (WHERE isfinite(score))) AS BIGINT) AS lo,
             CAST(ceil(max(score) FILTER (WHERE isfinite(score))) AS BIGINT) AS hi FROM s),
g AS (SELECT CAST(c AS INTEGER) AS cutoff FROM b, range(b.lo, b.hi + 1) t(c))
SELECT cutoff,
       CAST((SELECT count(*) FROM s WHERE label = 1 AND score < g.cutoff) AS BIGINT) AS bads_below,
       CAST((SELECT count(*) FROM s WHERE label = 0 AND score > g.cutoff) AS BIGINT) AS goods_above
FROM g

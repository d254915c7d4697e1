-- The cut-off where the share of bads below meets the share of goods above.
WITH s AS (SELECT label FROM ({{scale_score}}) WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)),
t AS (SELECT count(*) FILTER (WHERE label = 1) AS bb, count(*) FILTER (WHERE label = 0) AS gg FROM s),
w AS (SELECT cutoff, bads_below / (SELECT bb FROM t) AS bad_share, goods_above / (SELECT gg FROM t) AS good_share
      FROM ({{score_cutoff_sweep}}))
SELECT cutoff, bad_share, good_share, abs(bad_share - good_share) AS gap
FROM w ORDER BY gap, cutoff LIMIT 1

-- Credit loss before and after the score, loss saved, revenue loss and approval rate.
WITH d AS (SELECT label, decision FROM ({{score_decision}}) WHERE label IS NOT NULL AND decision IS NOT NULL),
c AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE label = 0) AS goods, count(*) FILTER (WHERE label = 1) AS bads,
           count(*) FILTER (WHERE decision = 'approve') AS approved,
           count(*) FILTER (WHERE decision = 'approve' AND label = 1) AS approved_bads,
           count(*) FILTER (WHERE decision = 'decline' AND label = 0) AS declined_goods
    FROM d
)
SELECT CAST(n AS BIGINT) AS n, CAST(goods AS BIGINT) AS goods, CAST(bads AS BIGINT) AS bads,
       CAST(approved AS BIGINT) AS approved, CAST(approved_bads AS BIGINT) AS approved_bads,
       CAST(declined_goods AS BIGINT) AS declined_goods,
       CASE WHEN n > 0 THEN 100.0 * bads / n END AS loss_before,
       CASE WHEN n > 0 THEN 100.0 * approved_bads / n END AS loss_after,
       CASE WHEN n > 0 THEN 100.0 * bads / n - 100.0 * approved_bads / n END AS loss_saved,
       CASE WHEN goods > 0 THEN 100.0 * declined_goods / goods END AS revenue_loss,
       CASE WHEN n > 0 THEN 100.0 * declined_goods / n END AS declined_goods_share,
       CASE WHEN n > 0 THEN 100.0 * approved / n END AS approval_rate,
       CASE WHEN approved > 0 THEN 100.0 * approved_bads / approved END AS approved_bad_rate
FROM c

-- Weight of evidence and information value per feature and bin over accepted rows.
WITH lb AS ({{feature_bins_long}}),
c AS (
    SELECT feature, bin, count(*) AS n, count(*) FILTER (WHERE label = 1) AS n_bad,
           count(*) FILTER (WHERE label = 0) AS n_good
    FROM lb WHERE label IS NOT NULL GROUP BY 1, 2
),
t AS (
    SELECT *, sum(n) OVER (PARTITION BY feature) AS nn, sum(n_bad) OVER (PARTITION BY feature) AS bb,
           sum(n_good) OVER (PARTITION BY feature) AS gg
    FROM c
),
w AS (
    SELECT *, CASE WHEN n_bad = 0 OR n_good = 0 THEN 0.0
                   ELSE ln((n_bad / bb) / (n_good / gg)) END AS woe
    FROM t
)
SELECT feature, bin, CAST(n AS BIGINT) AS n, CAST(n_bad AS BIGINT) AS n_bad, CAST(n_good AS BIGINT) AS n_good,
       n / nn AS pct, woe, (n_bad / bb - n_good / gg) * woe AS iv_part,
       sum((n_bad / bb - n_good / gg) * woe) OVER (
           PARTITION BY feature
           ORDER BY bin IS NULL,
                    CASE WHEN feature IN ('age', 'dependents', 'income', 'months_in_residence', 'months_in_company', 'dpd90_6m', 'dpd60_6m', 'dpd30_6m', 'dpd90_12m', 'dpd60_12m', 'dpd30_12m', 'utilization', 'trades_6m', 'trades_12m', 'pl_trades_6m', 'pl_trades_12m', 'inquiries_6m', 'inquiries_12m', 'home_loan', 'balance', 'total_trades', 'auto_loan')
                         THEN CAST(regexp_extract(bin, '^\((-?[0-9.]+),', 1) AS DOUBLE) END NULLS LAST,
                    bin
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS iv_cum
FROM w

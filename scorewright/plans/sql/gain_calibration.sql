-- Gain table with predicted bads and the ratio of running predicted to running actual bads.
WITH s AS (
    SELECT label, p_bad, ntile(10) OVER (ORDER BY p_bad DESC, application_id) AS bucket
    FROM ({{scale_score}}) WHERE label IS NOT NULL AND p_bad IS NOT NULL
),
b AS (SELECT bucket, count(*) AS n, count(*) FILTER (WHERE label = 1) AS n_bad, sum(p_bad) AS predicted FROM s GROUP BY 1),
r AS (
    SELECT *, sum(n) OVER (ORDER BY bucket) AS cum_n, sum(n_bad) OVER (ORDER BY bucket) AS cum_bad,
           sum(predicted) OVER (ORDER BY bucket) AS cum_predicted, sum(n_bad) OVER () AS tb
    FROM b
)
SELECT CAST(bucket AS INTEGER) AS bucket, CAST(n AS BIGINT) AS n, CAST(cum_n AS BIGINT) AS cum_n,
       CAST(n_bad AS BIGINT) AS n_bad, CAST(cum_bad AS BIGINT) AS cum_bad,
       CASE WHEN tb > 0 THEN 100.0 * cum_bad / tb END AS gain,
       CASE WHEN tb > 0 THEN (100.0 * cum_bad / tb) / (bucket * 10.0) END AS lift,
       predicted, cum_predicted,
       CASE WHEN cum_bad <> 0 THEN cum_predicted / cum_bad END AS ratio
FROM r

-- Kernel density per label group, grid extended three bandwidths past the data.
WITH b AS ({{application_base}}),
l AS (FROM (SELECT label, CAST(age AS DOUBLE) AS age, income, CAST(utilization AS DOUBLE) AS utilization FROM b)
      UNPIVOT (value FOR feature IN (age, income, utilization))),
s AS (
    SELECT feature, label, count(*) AS nn, stddev_samp(value) AS sd, min(value) AS lo, max(value) AS hi,
           quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
    FROM l GROUP BY feature, label
),
h AS (SELECT *, CASE WHEN 0.9 * least(sd, iqr / 1.34) * pow(nn, -0.2) = 0 THEN sd
                     ELSE 0.9 * least(sd, iqr / 1.34) * pow(nn, -0.2) END AS bw FROM s),
g AS (SELECT h.*, CAST(i AS INTEGER) AS i, (lo - 3 * bw) + i * ((hi + 3 * bw) - (lo - 3 * bw)) / 511 AS x
      FROM h, range(0, 512) t(i))
SELECT g.feature, g.label, g.i, g.x, sum(exp(-((g.x - l.value) / g.bw) * ((g.x - l.value) / g.bw) / 2) / sqrt(2 * pi())) / (g.nn * g.bw) AS density, g.bw AS bandwidth
FROM g JOIN l ON l.feature = g.feature AND l.label IS NOT DISTINCT FROM g.label
GROUP BY g.feature, g.label, g.i, g.x, g.nn, g.bw

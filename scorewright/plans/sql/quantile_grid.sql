-- 1,001 linearly interpolated quantiles of age, income and months_in_company:
-- position (n-1)p in the sorted non-null values, interpolating between neighbours.
WITH x AS (SELECT CAST(age AS DOUBLE) AS age, income, CAST(months_in_company AS DOUBLE) AS months_in_company FROM demographics),
l AS (FROM x UNPIVOT (v FOR column_name IN (age, income, months_in_company))),
r AS (SELECT column_name, v, row_number() OVER (PARTITION BY column_name ORDER BY v) - 1 AS k,
             count(*) OVER (PARTITION BY column_name) AS n FROM l),
p AS (SELECT CAST(i AS DOUBLE) / 1000 AS p FROM range(0, 1001) t(i)),
t AS (SELECT c.column_name, p.p, (c.n - 1) * p.p AS h, floor((c.n - 1) * p.p) AS lo
      FROM (SELECT DISTINCT column_name, n FROM r) c, p)
SELECT t.column_name, t.p, a.v + (t.h - t.lo) * (coalesce(b.v, a.v) - a.v) AS value
FROM t JOIN r a ON a.column_name = t.column_name AND a.k = t.lo
LEFT JOIN r b ON b.column_name = t.column_name AND b.k = t.lo + 1

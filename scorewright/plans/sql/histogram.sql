-- Width-0.5 right-closed histograms centred on multiples of 0.5 (balance in 10,000s).
WITH b AS ({{application_base}}),
l AS (FROM (SELECT CAST(age AS DOUBLE) AS age, income, CAST(months_in_residence AS DOUBLE) AS months_in_residence,
                   CAST(months_in_company AS DOUBLE) AS months_in_company, CAST(utilization AS DOUBLE) AS utilization,
                   balance / 10000.0::DOUBLE AS balance FROM b)
      UNPIVOT (value FOR feature IN (age, income, months_in_residence, months_in_company, utilization, balance))),
s AS (SELECT feature, count(*) AS nn, avg(value) AS mean FROM l GROUP BY 1),
c AS (SELECT feature, 0.5 * ceil(value / 0.5 - 0.5) AS centre, count(*) AS n FROM l GROUP BY 1, 2)
SELECT c.feature, CAST(centre AS DOUBLE) AS centre, CAST(n AS BIGINT) AS n, n / (nn * 0.5) AS density, mean
FROM c JOIN s USING (feature)

-- Ranked information values with the number of bins and the 0.01 screen.
WITH w AS (SELECT feature, sum(iv_part) AS iv, CAST(count(*) AS INTEGER) AS n_bins FROM ({{woe_table}}) GROUP BY feature)
SELECT feature, iv, CAST(row_number() OVER (ORDER BY iv DESC, feature) AS INTEGER) AS rank, n_bins, iv > 0.01 AS passes FROM w

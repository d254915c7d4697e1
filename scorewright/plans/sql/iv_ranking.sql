-- Features ranked by descending information value, ties by name.
SELECT feature, iv, CAST(row_number() OVER (ORDER BY iv DESC, feature) AS INTEGER) AS rank
FROM ({{information_value}})

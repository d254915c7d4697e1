-- Total information value per feature.
SELECT feature, sum(iv_part) AS iv FROM ({{woe_table}}) GROUP BY feature

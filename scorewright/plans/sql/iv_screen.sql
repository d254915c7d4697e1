-- Every feature with a flag for information value above 0.01.
SELECT feature, iv, iv > 0.01 AS passes FROM ({{information_value}})

-- Largest tpr - fpr on the ROC curve and the largest threshold reaching it.
WITH r AS (SELECT *, tpr - fpr AS gap FROM ({{roc_curve}}))
SELECT max(gap) AS ks, arg_max(threshold, (gap, threshold)) AS threshold FROM r

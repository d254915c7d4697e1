-- Approve above 400 points, decline at or below.
SELECT application_id, label, population, score,
       CASE WHEN score IS NULL OR isnan(score) THEN NULL WHEN score > 400 THEN 'approve' ELSE 'decline' END AS decision
FROM ({{scale_score}})

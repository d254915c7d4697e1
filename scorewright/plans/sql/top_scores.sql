-- The 100 safest applications by score, +inf first, ties by key.
SELECT CAST(row_number() OVER (ORDER BY score DESC, application_id) AS INTEGER) AS rank,
       application_id, label, p_bad, score
FROM ({{scale_score}}) WHERE score IS NOT NULL AND NOT isnan(score)
ORDER BY score DESC, application_id LIMIT 100

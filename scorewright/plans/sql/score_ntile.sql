-- Ten equal-count buckets by descending p_bad, ties by key, larger buckets first.
SELECT application_id, CAST(ntile(10) OVER (ORDER BY p_bad DESC, application_id) AS INTEGER) AS bucket
FROM ({{scale_score}}) WHERE label IS NOT NULL AND p_bad IS NOT NULL

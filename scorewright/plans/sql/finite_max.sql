-- Largest finite score per label group and the count of infinite scores.
SELECT label, max(score) FILTER (WHERE isfinite(score)) AS max_score,
       CAST(count(*) FILTER (WHERE isinf(score)) AS BIGINT) AS n_infinite
FROM ({{scale_score}}) GROUP BY label

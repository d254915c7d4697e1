-- Share of rejects flagged bad at p_bad >= 0.05, beside the accepted rows' share.
WITH s AS (SELECT * FROM ({{scale_score}})),
c AS (
    SELECT count(*) FILTER (WHERE population = 'reject') AS rejects,
           count(*) FILTER (WHERE population = 'reject' AND p_bad IS NOT NULL) AS scored,
           count(*) FILTER (WHERE population = 'reject' AND p_bad >= 0.05) AS flagged,
           count(*) FILTER (WHERE population = 'accepted' AND p_bad IS NOT NULL) AS a_s,
           count(*) FILTER (WHERE population = 'accepted' AND p_bad >= 0.05) AS a_f
    FROM s
)
SELECT CAST(rejects AS BIGINT) AS rejects, CAST(scored AS BIGINT) AS scored, CAST(flagged AS BIGINT) AS flagged,
       CASE WHEN scored > 0 THEN flagged / scored END AS share,
       CASE WHEN a_s > 0 THEN a_f / a_s END AS accepted_share
FROM c

-- Distinct applications, bads and rejects per UTC day of application.
SELECT CAST(applied_at AS DATE) AS day,
       CAST(count(DISTINCT application_id) AS BIGINT) AS applications,
       CAST(count(DISTINCT application_id) FILTER (WHERE label = 1) AS BIGINT) AS bads,
       CAST(count(DISTINCT application_id) FILTER (WHERE label IS NULL) AS BIGINT) AS rejects
FROM demographics WHERE applied_at IS NOT NULL GROUP BY 1

-- Label agreement of the feeds joined on key alone after removing repeated keys.
WITH d AS (SELECT application_id, label FROM demographics
           WHERE application_id IN (SELECT application_id FROM demographics GROUP BY 1 HAVING count(*) = 1)),
     b AS (SELECT application_id, label FROM bureau
           WHERE application_id IN (SELECT application_id FROM bureau GROUP BY 1 HAVING count(*) = 1)),
     j AS (SELECT d.label AS a, b.label AS b FROM d JOIN b USING (application_id))
SELECT CAST(count(*) AS BIGINT) AS joined,
       CAST(count(*) FILTER (WHERE a IS DISTINCT FROM b) AS BIGINT) AS differing,
       count(*) FILTER (WHERE a IS DISTINCT FROM b) = 0 AS identical
FROM j

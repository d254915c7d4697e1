-- Distinct rows of the bureau feed.
SELECT DISTINCT * FROM bureau

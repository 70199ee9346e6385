-- Records per role and canonical city, with subtotals.
WITH placed AS (
    SELECT r.*, coalesce(standardized_role, 'Unknown') AS job, coalesce(m.city, 'Unknown') AS town
    FROM structured_insights r
    JOIN raw_postings p USING (id)
    LEFT JOIN ({{normalize_places}}) m ON m.location = p.location
)
SELECT ['role_city', 'role', 'city', 'all'][grouping(job, town) + 1] AS grain,
       coalesce(job, '*') AS role, coalesce(town, '*') AS city, count(*) AS n,
       count(*) FILTER (remote_work_available = 'Remote') AS remote,
       count(*) FILTER (seniority = 'Junior') AS junior,
       count(*) FILTER (finnish_language_required) AS finnish
FROM placed
GROUP BY CUBE (job, town)
HAVING count(*) > 0

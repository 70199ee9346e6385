-- The pairs of skills in at least 1% of the records. The job prunes rather than samples, so its
-- estimates are these exact counts.
WITH mentions AS (SELECT DISTINCT id, unnest(skills) AS skill FROM structured_insights),
base AS (SELECT count(*) AS records FROM structured_insights)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS estimate, records
FROM mentions a JOIN mentions b ON a.id = b.id AND a.skill < b.skill, base
GROUP BY ALL
HAVING 100 * count(*) >= records

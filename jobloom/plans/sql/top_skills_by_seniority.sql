-- The five most mentioned skills of each tier.
SELECT seniority,
       row_number() OVER (PARTITION BY seniority ORDER BY count(*) DESC, skill)::INTEGER AS rank,
       skill, count(*) AS n
FROM (SELECT seniority, unnest(skills) AS skill FROM structured_insights)
WHERE seniority IN ('Lead', 'Senior', 'Mid', 'Junior') AND skill IS NOT NULL
GROUP BY seniority, skill
QUALIFY rank <= 5

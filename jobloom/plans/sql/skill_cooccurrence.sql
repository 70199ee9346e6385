-- The twenty commonest pairs of skills within one list.
WITH mentions AS (SELECT id, unnest(skills) AS skill FROM structured_insights),
pairs AS (
    SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS n
    FROM mentions a JOIN mentions b ON a.id = b.id AND a.skill < b.skill
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT row_number() OVER (ORDER BY n DESC, skill_a, skill_b)::INTEGER AS rank, skill_a, skill_b, n,
       100 * n / (SELECT count(*) FROM structured_insights) AS pct
FROM pairs
QUALIFY rank <= 20

-- All market reports in one table.
SELECT 'pairs' AS report, rank, skill_a AS label, skill_b AS detail, n, pct
FROM ({{skill_cooccurrence}})
UNION ALL SELECT 'skills', rank, skill, NULL, n, pct FROM ({{top_skills}})
UNION ALL SELECT 'tools', rank, tool, NULL, n, pct FROM ({{top_tools}})
UNION ALL SELECT 'locations', rank, location, NULL, n, pct FROM ({{geographic_distribution}})
UNION ALL SELECT dimension, rank, label, NULL, n, pct FROM ({{category_distributions}})
UNION ALL SELECT 'skills_' || lower(seniority), rank, skill, NULL, n, NULL
          FROM ({{top_skills_by_seniority}})

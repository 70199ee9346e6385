-- Records by seniority, experience and work arrangement, and postings by status.
WITH counts AS (
    SELECT 'seniority' AS dimension, seniority AS label, count(*) AS n, 100 AS scale,
           list_position(['Lead', 'Senior', 'Mid', 'Junior'], seniority) AS place
    FROM structured_insights GROUP BY seniority
    UNION ALL
    SELECT 'experience', years_experience_required, count(*), 10,
           list_position(['0-2', '2-5', '5-10', '10+', 'Not specified'], years_experience_required)
    FROM structured_insights WHERE years_experience_required IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'remote', remote_work_available, count(*), 10, -count(*)
    FROM structured_insights WHERE remote_work_available IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'status', extraction_status, count(*), 100, -count(*) FROM raw_postings GROUP BY 2
)
SELECT dimension,
       row_number() OVER (
           PARTITION BY dimension ORDER BY place NULLS LAST, label NULLS LAST)::INTEGER AS rank,
       label, n, ((200 * scale * n + total) // (2 * total))::DOUBLE / scale AS pct
FROM (SELECT *, sum(n) OVER (PARTITION BY dimension) AS total FROM counts)

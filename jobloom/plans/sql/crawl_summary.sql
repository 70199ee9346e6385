-- Hydrated, failed and waiting postings, and the leading roles and skills.
WITH postings AS (
    SELECT count(*) AS total, count(*) FILTER (body_text <> '') AS hydrated,
           count(*) FILTER (extraction_status = 'failed') AS failed
    FROM raw_postings
),
labels AS (
    SELECT 'roles' AS section, nullif(standardized_role, 'Unknown') AS label
    FROM structured_insights
    UNION ALL SELECT 'skills', unnest(skills) FROM structured_insights
)
SELECT 'postings' AS section, rank, label, n, if(total = 0, 0, 100 * n / total) AS pct
FROM postings, LATERAL (VALUES
    (1, 'total', total), (2, 'hydrated', hydrated), (3, 'failed', failed),
    (4, 'shells', total - hydrated)
) AS figures(rank, label, n)
UNION ALL
SELECT section, row_number() OVER (PARTITION BY section ORDER BY count(*) DESC, label)::INTEGER
           AS rank,
       label, count(*), 100 * count(*) / (SELECT count(*) FROM structured_insights)
FROM labels
WHERE label IS NOT NULL
GROUP BY section, label
QUALIFY rank <= 10

-- Every figure of the market dashboard.
WITH labels AS (
    SELECT 'skills' AS panel, unnest(skills) AS label FROM structured_insights
    UNION ALL SELECT 'tools', unnest(frameworks_tools) FROM structured_insights
    UNION ALL SELECT 'seniority', seniority FROM structured_insights
    UNION ALL SELECT 'remote', remote_work_available FROM structured_insights
    UNION ALL SELECT 'experience', years_experience_required FROM structured_insights
    UNION ALL SELECT 'locations', location FROM raw_postings
              WHERE body_text <> '' AND location NOT IN ('', 'Pending', 'Unknown')
),
counts AS (
    SELECT panel, label, count(*) AS n,
           if(panel = 'experience', list_position(['0-2', '2-5', '5-10', '10+'], label), -count(*))
               AS place
    FROM labels
    WHERE label IS NOT NULL OR panel = 'seniority'
    GROUP BY panel, label
),
postings AS (
    SELECT count(*) AS total, count(*) FILTER (extraction_status = 'done') AS done,
           count(*) FILTER (extraction_status = 'failed') AS failed
    FROM raw_postings
),
records AS (
    SELECT count(*) FILTER (is_english) AS english, count(is_english) AS known
    FROM structured_insights
)
SELECT panel,
       row_number() OVER (PARTITION BY panel ORDER BY place NULLS LAST, label NULLS LAST)::INTEGER
           AS rank,
       label, n::DOUBLE AS value
FROM counts
QUALIFY CASE WHEN panel IN ('skills', 'tools') THEN rank <= 15
    WHEN panel = 'locations' THEN rank <= 10 ELSE true END
UNION ALL
SELECT 'kpi', rank, label, value
FROM postings, records, LATERAL (VALUES
    (1, 'total', total),
    (2, 'done', done),
    (3, 'failed', failed),
    (4, 'done_pct', if(total = 0, 0, 100 * done / total)),
    (5, 'english', english),
    (6, 'not_english', known - english),
    (7, 'english_pct', if(known = 0, 0, 100 * english / known))
) AS figures(rank, label, value)

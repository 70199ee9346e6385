-- The demand for every skill and tool.
SELECT kind, term, count(*) AS mentions, count(DISTINCT id) AS records,
       min(extracted_at) AS first_seen, max(extracted_at) AS last_seen
FROM (
    SELECT id, extracted_at, 'skill' AS kind, unnest(skills) AS term FROM structured_insights
    UNION ALL SELECT id, extracted_at, 'tool', unnest(frameworks_tools) FROM structured_insights
)
WHERE term IS NOT NULL
GROUP BY kind, term

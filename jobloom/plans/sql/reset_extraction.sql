-- What a reset does to each of the three tables.
SELECT 'raw_postings' AS table_name, count(*) AS rows_before, count(*) AS rows_after,
       count(*) FILTER (extraction_status <> 'pending') AS rows_changed
FROM raw_postings
UNION ALL SELECT 'structured_insights', count(*), 0, count(*) FROM structured_insights
UNION ALL SELECT 'failed_extractions', count(*), 0, count(*) FROM failed_extractions

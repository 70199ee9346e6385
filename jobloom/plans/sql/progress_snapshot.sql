-- Postings by status, and the records as a share of those that are done.
SELECT count(*) FILTER (extraction_status = 'pending') AS pending,
       count(*) FILTER (extraction_status = 'done') AS done,
       count(*) FILTER (extraction_status = 'failed') AS failed,
       count(*) AS total,
       (SELECT count(*) FROM structured_insights) AS records,
       100 * (SELECT count(*) FROM structured_insights) / greatest(done, 1) AS coverage_pct
FROM raw_postings

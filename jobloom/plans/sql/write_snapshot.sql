-- The two restore points as they read back: the tables as given, and after a reset.
SELECT '20250201_000000' AS run_id, 'raw_postings' AS table_name, count(*) AS row_count,
       count(*) FILTER (extraction_status = 'pending') AS pending_count, max(id) AS max_id
FROM raw_postings
UNION ALL SELECT '20250201_000000', 'structured_insights', count(*), NULL, max(id)
          FROM structured_insights
UNION ALL SELECT '20250201_000000', 'failed_extractions', count(*), NULL, max(id)
          FROM failed_extractions
UNION ALL SELECT '20250202_000000', 'raw_postings', count(*), count(*), max(id) FROM raw_postings
UNION ALL SELECT '20250202_000000', 'structured_insights', 0, NULL, NULL
UNION ALL SELECT '20250202_000000', 'failed_extractions', 0, NULL, NULL

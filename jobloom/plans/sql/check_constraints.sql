-- What would break the keys and statuses of the store if the old backups were loaded as they are.
WITH postings AS (
    SELECT id, url, extraction_status FROM raw_postings
    UNION ALL SELECT id, url, extraction_status FROM legacy_postings
),
ids AS (
    SELECT 'postings' AS table_name, id FROM postings
    UNION ALL SELECT 'records', id FROM structured_insights
    UNION ALL SELECT 'records', id FROM legacy_insights
    UNION ALL SELECT 'dead_letters', id FROM failed_extractions
),
offences AS (
    SELECT table_name, 'null_id' AS reason, '' AS value FROM ids WHERE id IS NULL
    UNION ALL SELECT table_name, 'repeated_id', id FROM ids
              QUALIFY count(id) OVER (PARTITION BY table_name, id) > 1
    UNION ALL SELECT table_name, 'orphan', id FROM ids ANTI JOIN postings USING (id)
              WHERE id IS NOT NULL
    UNION ALL SELECT 'postings', 'null_url', '' FROM postings WHERE url IS NULL
    UNION ALL SELECT 'postings', 'repeated_url', url FROM postings
              QUALIFY count(url) OVER (PARTITION BY url) > 1
    UNION ALL SELECT 'postings', 'bad_status', extraction_status FROM postings
              WHERE extraction_status NOT IN ('pending', 'done', 'failed')
)
SELECT *, count(*) AS n FROM offences GROUP BY ALL

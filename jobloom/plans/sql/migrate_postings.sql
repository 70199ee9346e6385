-- The postings table after the acceptable legacy rows have joined it.
WITH legacy AS (
    SELECT DISTINCT * REPLACE (coalesce(extraction_status, 'pending') AS extraction_status)
    FROM legacy_postings
)
SELECT *, 'current' AS origin FROM raw_postings
UNION ALL BY NAME
SELECT *, 'legacy' AS origin
FROM legacy
WHERE id IS NOT NULL AND url IS NOT NULL AND extraction_status IN ('pending', 'done', 'failed')
  AND id NOT IN (SELECT id FROM raw_postings) AND url NOT IN (SELECT url FROM raw_postings)
QUALIFY count(*) OVER (PARTITION BY id) = 1 AND count(*) OVER (PARTITION BY url) = 1

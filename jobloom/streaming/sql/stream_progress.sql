-- The stored number of postings of each status, and the changes on top of it.
WITH changes AS (
    SELECT DISTINCT * FROM status_changes WHERE new_status IN ('pending', 'done', 'failed')
)
SELECT *, stored + entered - departed AS n
FROM (
    SELECT status AS extraction_status,
           (SELECT count(*) FROM raw_postings p WHERE p.extraction_status = status) AS stored,
           (SELECT count(*) FROM changes WHERE new_status = status) AS entered,
           (SELECT count(*) FROM changes WHERE old_status = status) AS departed
    FROM (VALUES ('pending'), ('done'), ('failed')) AS statuses(status)
)

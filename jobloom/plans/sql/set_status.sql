-- Each posting's status before and after its latest valid change.
WITH latest AS (
    SELECT id, new_status, ts
    FROM status_changes
    WHERE new_status IN ('pending', 'done', 'failed')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, change_id DESC) = 1
)
SELECT id, p.extraction_status AS stored_status,
       coalesce(new_status, p.extraction_status) AS extraction_status,
       ts AS changed_at
FROM raw_postings p LEFT JOIN latest USING (id)

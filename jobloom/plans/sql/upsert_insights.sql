-- The records table after each posting's latest valid reply is merged into it.
WITH delivery AS (
    SELECT r.* EXCLUDE (reply_id), TIMESTAMP '2025-02-01' AS extracted_at
    FROM ({{normalize_records}}) r JOIN model_replies m USING (reply_id)
    WHERE r.id IN (SELECT id FROM raw_postings)
    QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY replied_at DESC, reply_id DESC) = 1
)
SELECT id, if(id IN (SELECT id FROM structured_insights), 'replaced', 'inserted') AS action,
       * EXCLUDE (id), 'done' AS extraction_status
FROM delivery
UNION ALL
SELECT r.id, 'kept', r.* EXCLUDE (id), extraction_status
FROM structured_insights r LEFT JOIN raw_postings p ON p.id = r.id
WHERE r.id NOT IN (SELECT id FROM delivery)

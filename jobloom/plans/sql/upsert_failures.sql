-- The dead letters after each posting's latest reply, if rejected, is merged into them.
WITH delivery AS (
    SELECT id, trim(coalesce(raw_output, ''), {{_white_space}}) AS raw_output, cause
    FROM ({{_checked_model_replies}})
    WHERE id IN (SELECT id FROM raw_postings)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY replied_at DESC, reply_id DESC) = 1
        AND cause IS NOT NULL
)
SELECT id, if(id IN (SELECT id FROM failed_extractions), 'replaced', 'inserted') AS action,
       raw_output, cause, TIMESTAMP '2025-02-01' AS failed_at, 'failed' AS extraction_status
FROM delivery
UNION ALL
SELECT id, 'kept', raw_output, NULL, failed_at, extraction_status
FROM failed_extractions LEFT JOIN raw_postings USING (id)
WHERE id NOT IN (SELECT id FROM delivery)

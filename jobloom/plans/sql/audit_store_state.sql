-- The ways in which a posting's status, record, dead letter and hash disagree.
WITH facts AS (
    SELECT *, id IN (SELECT id FROM structured_insights) AS has_record,
           id IN (SELECT id FROM failed_extractions) AS has_letter,
           coalesce(body_text, '') AS text, coalesce(content_hash, '') AS stored_hash
    FROM raw_postings
)
SELECT id, problem, extraction_status
FROM facts, LATERAL (VALUES
    ('done_without_record', extraction_status = 'done' AND NOT has_record),
    ('record_not_done', extraction_status <> 'done' AND has_record),
    ('failed_without_dead_letter', extraction_status = 'failed' AND NOT has_letter),
    ('stale_dead_letter', extraction_status <> 'failed' AND has_letter),
    ('record_of_shell', text = '' AND has_record),
    ('missing_hash', text <> '' AND stored_hash = ''),
    ('stale_hash', stored_hash NOT IN ('', md5(text)))
) AS checks(problem, applies)
WHERE applies

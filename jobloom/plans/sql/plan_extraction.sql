-- Whether each pending posting is skipped, copies a record, waits for a twin or is inferred.
WITH queue AS (
    SELECT id, scraped_at, content_hash,
           coalesce(nullif(content_hash, ''), md5(coalesce(body_text, ''))) AS fingerprint
    FROM raw_postings
    WHERE extraction_status = 'pending'
),
options AS (
    SELECT id, fingerprint, id IN (SELECT id FROM structured_insights) AS has_record,
           (SELECT min(p.id) FROM raw_postings p JOIN structured_insights r ON r.id = p.id
            WHERE p.content_hash = q.fingerprint AND p.id <> q.id) AS stored_donor,
           (SELECT first(e.id ORDER BY e.scraped_at, e.id) FROM queue e
            WHERE e.content_hash = q.fingerprint AND (e.scraped_at, e.id) < (q.scraped_at, q.id))
                AS earlier_twin
    FROM queue q
)
SELECT id, fingerprint,
       CASE WHEN has_record THEN 'skip' WHEN stored_donor IS NOT NULL THEN 'copy'
            WHEN earlier_twin IS NOT NULL THEN 'wait' ELSE 'infer' END AS action,
       CASE WHEN NOT has_record THEN coalesce(stored_donor, earlier_twin) END AS donor_id
FROM options

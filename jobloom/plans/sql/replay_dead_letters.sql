-- Each dead letter's cause under today's validation, and what can be done about it.
WITH replies AS (FROM failed_extractions)
SELECT id, cause,
       CASE WHEN id NOT IN (SELECT id FROM raw_postings) THEN 'orphan'
            WHEN id IN (SELECT id FROM structured_insights) THEN 'resolved'
            WHEN cause IS NULL THEN 'recoverable' ELSE 'needs_model' END AS verdict
FROM ({{_checked_replies}})

-- The Finnish-required flag against the latest human verdict.
WITH verdicts AS (
    SELECT id, last(finnish_required ORDER BY reviewed_at, review_id) AS verdict
    FROM review_labels
    WHERE finnish_required IS NOT NULL
    GROUP BY id
)
SELECT CASE is_english WHEN true THEN 'english' WHEN false THEN 'other'
           ELSE 'unknown' END AS posting_language,
       count(*) FILTER (flag AND verdict) AS true_pos,
       count(*) FILTER (flag AND NOT verdict) AS false_pos,
       count(*) FILTER (NOT flag AND verdict) AS false_neg,
       count(*) FILTER (NOT flag AND NOT verdict) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS flag_precision,
       true_pos / nullif(true_pos + false_neg, 0) AS flag_recall
FROM (SELECT id, is_english, finnish_language_required AS flag FROM structured_insights)
JOIN verdicts USING (id)
WHERE flag IS NOT NULL
GROUP BY posting_language

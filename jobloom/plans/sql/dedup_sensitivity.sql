-- The share of jobs that require Finnish under each way to deduplicate, and under none.
WITH survivors AS (
    SELECT dedup_key, policy, id FROM ({{dedupe_postings}})
    UNION ALL SELECT 'none', 'keep_all', id FROM raw_postings WHERE body_text <> ''
)
SELECT dedup_key, policy, count(s.id) AS postings, count(r.id) AS extracted,
       count(*) FILTER (finnish_language_required) AS finnish_required,
       if(extracted = 0, 0, 100 * finnish_required / extracted) AS finnish_pct
FROM (VALUES ('none', 'keep_all'), ('content', 'first_seen'), ('content', 'prefer_finnish'),
             ('title', 'first_seen'), ('title', 'prefer_finnish')) AS ways(dedup_key, policy)
LEFT JOIN survivors s USING (dedup_key, policy)
LEFT JOIN structured_insights r ON r.id = s.id
GROUP BY dedup_key, policy

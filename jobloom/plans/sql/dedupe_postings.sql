-- The survivor of each group of duplicates, under both keys and both policies.
WITH members AS (
    SELECT dedup_key, policy, id, scraped_at,
           coalesce('key ' || if(dedup_key = 'content', content_key, title_key), 'own ' || id)
               AS grp,
           policy = 'prefer_finnish' AND finnish_language_required IS TRUE AS preferred
    FROM ({{_hydrated_postings}}) LEFT JOIN structured_insights USING (id),
         (VALUES ('content'), ('title')) AS keys(dedup_key),
         (VALUES ('first_seen'), ('prefer_finnish')) AS policies(policy)
)
SELECT dedup_key, policy, first(id ORDER BY preferred DESC, scraped_at, id) AS id,
       count(*) AS group_size
FROM members
GROUP BY dedup_key, policy, grp

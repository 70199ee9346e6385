-- The records table after the acceptable legacy rows have joined it.
WITH readable AS (
    SELECT DISTINCT *
    FROM legacy_insights
    WHERE id IS NOT NULL AND extracted_at IS NOT NULL
      AND list_bool_and(list_transform([skills, frameworks_tools], lambda text: CASE
          WHEN text IS NULL THEN true
          WHEN NOT json_valid(text) OR regexp_matches(text, ',\s*\]\s*$') THEN false
          ELSE json_type(text) = 'ARRAY'
              AND list_has_all(['VARCHAR', 'NULL'], json_type(text, '$[*]'))
          END))
),
latest AS (SELECT * FROM readable QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY id))
SELECT *, 'current' AS origin FROM structured_insights
UNION ALL BY NAME
SELECT * REPLACE (from_json(skills, '["VARCHAR"]') AS skills,
                  from_json(frameworks_tools, '["VARCHAR"]') AS frameworks_tools),
                  'legacy' AS origin
FROM latest
WHERE id NOT IN (SELECT id FROM structured_insights)
QUALIFY count(*) OVER (PARTITION BY id) = 1

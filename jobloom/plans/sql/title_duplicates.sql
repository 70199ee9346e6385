-- Postings that repeat a title, each with its original.
SELECT id, title, first_value(id) OVER (PARTITION BY title_key ORDER BY title, id) AS duplicate_of
FROM ({{_hydrated_postings}})
WHERE title_key IS NOT NULL
QUALIFY id <> duplicate_of

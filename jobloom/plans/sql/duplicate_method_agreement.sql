-- Postings by whether they share their text, and their title, with another.
WITH flagged AS (
    SELECT id, count(content_key) OVER (PARTITION BY content_key) > 1 AS same_content,
           count(title_key) OVER (PARTITION BY title_key) > 1 AS same_title
    FROM ({{_hydrated_postings}})
)
SELECT same_content, same_title, count(id) AS n,
       100 * count(id) / greatest((SELECT count(*) FROM flagged), 1) AS pct
FROM (VALUES (false, false), (false, true), (true, false), (true, true))
    AS cells(same_content, same_title)
LEFT JOIN flagged USING (same_content, same_title)
GROUP BY same_content, same_title

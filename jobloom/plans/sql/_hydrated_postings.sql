-- Postings with text, and the two keys by which they can be duplicates.
SELECT *,
       nullif(content_hash, '') AS content_key,
       CASE WHEN title NOT IN ('', 'Unknown') THEN trim(lower(title), {{_white_space}}) END
           AS title_key
FROM raw_postings
WHERE body_text <> ''

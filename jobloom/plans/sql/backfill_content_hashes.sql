-- The hash of each text that has none stored.
SELECT id, md5(body_text) AS content_hash
FROM raw_postings
WHERE body_text <> '' AND coalesce(content_hash, '') = ''

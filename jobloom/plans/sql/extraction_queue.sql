-- The postings that wait for extraction.
SELECT id, url, title, company, location, body_text, content_hash
FROM raw_postings
WHERE extraction_status = 'pending'

-- Each posting's location before and after it is mapped to its canonical city.
SELECT id, p.location AS old_location, city AS location, city IS DISTINCT FROM p.location AS changed
FROM raw_postings p LEFT JOIN ({{normalize_places}}) m ON m.location = p.location

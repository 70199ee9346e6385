-- Each posting's location before and after the spellings of done postings are tidied.
SELECT id, p.location AS old_location, coalesce(city, p.location) AS location,
       coalesce(city <> p.location, false) AS changed
FROM raw_postings p LEFT JOIN ({{tidy_places}}) m ON m.location = p.location

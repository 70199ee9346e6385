-- Each address without the favourites suffix, and the posting stored under that.
SELECT p.id, canonical_url, canonical_url <> p.url AS had_suffix, nullif(twin.id, p.id) AS twin_id
FROM (SELECT id, url, regexp_replace(url, '/lisaa_suosikkeihin$', '') AS canonical_url
      FROM raw_postings) p
LEFT JOIN raw_postings twin ON twin.url = canonical_url

-- All shells, oldest first, in fetch cycles of 500.
SELECT id, fetch_url, queue_no, (queue_no + 499) // 500 AS cycle_no, backlog,
       (backlog + 499) // 500 AS cycles
FROM (
    SELECT id, regexp_replace(url, '/lisaa_suosikkeihin$', '') AS fetch_url,
           row_number() OVER (ORDER BY scraped_at, id) AS queue_no, count(*) OVER () AS backlog
    FROM raw_postings
    WHERE coalesce(body_text, '') = ''
)

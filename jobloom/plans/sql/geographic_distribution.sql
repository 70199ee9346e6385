-- The fifteen locations with the most postings.
WITH counts AS (
    SELECT location, count(*) AS n, sum(count(*)) OVER () AS total
    FROM raw_postings
    WHERE body_text IS NOT NULL AND location NOT IN ('', 'Pending', 'Unknown')
    GROUP BY location
)
SELECT row_number() OVER (ORDER BY n DESC, location)::INTEGER AS rank, location, n,
       ((20000 * n + total) // (2 * total))::DOUBLE / 100 AS pct
FROM counts
QUALIFY rank <= 15

-- Every location among done postings, numbered by name, and a grand total.
SELECT coalesce(location, '') AS location, grouping(location) = 1 AS is_total, count(*) AS n,
       if(grouping(location) = 1, NULL, row_number() OVER (ORDER BY location NULLS LAST)) AS sort_no
FROM raw_postings
WHERE extraction_status = 'done' AND location NOT IN ('', 'Pending')
GROUP BY ROLLUP (location)

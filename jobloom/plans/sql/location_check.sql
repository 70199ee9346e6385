-- How complete the locations of done postings are, and the commonest of them.
WITH done AS (SELECT location FROM raw_postings WHERE extraction_status = 'done'),
counts AS (
    SELECT count(*) AS total, count(*) - count(location) AS absent,
           count(*) FILTER (location = '') AS blank,
           count(*) FILTER (location = 'Pending') AS waiting,
           count(*) FILTER (location NOT IN ('', 'Pending')) AS good
    FROM done
)
SELECT 'completeness' AS section, rank, label, n, if(total = 0, 0, 100 * n / total) AS pct
FROM counts, LATERAL (VALUES
    (1, 'total', total), (2, 'null', absent), (3, 'empty', blank), (4, 'pending', waiting),
    (5, 'invalid', absent + blank + waiting), (6, 'valid', good)
) AS figures(rank, label, n)
UNION ALL
SELECT 'top', row_number() OVER (ORDER BY count(*) DESC, location)::INTEGER AS rank, location,
       count(*),
       100 * count(*) / (SELECT good FROM counts)
FROM done
WHERE location NOT IN ('', 'Pending')
GROUP BY location
QUALIFY rank <= 15

-- How many spellings and postings fold into each city.
WITH spellings AS (
    SELECT city, location, count(*) AS n
    FROM raw_postings JOIN ({{normalize_places}}) USING (location)
    GROUP BY ALL
)
SELECT city, sum(n)::BIGINT AS postings, count(*) AS variants,
       sum(if(location <> city, n, 0))::BIGINT AS changed_postings,
       count(*) FILTER (location <> city) AS changed_variants,
       first(location ORDER BY n DESC, location) FILTER (location <> city) AS top_changed
FROM spellings
GROUP BY city

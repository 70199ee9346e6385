-- Each location of done postings with its tidy spelling.
SELECT location, postings, if(first_entry = '', location, {{_first_entry_in_title_case}}) AS city
FROM (
    SELECT location, count(*) AS postings,
           trim(split_part(location, ',', 1), {{_white_space}}) AS first_entry
    FROM raw_postings
    WHERE extraction_status = 'done' AND location NOT IN ('', 'Pending')
    GROUP BY location
)

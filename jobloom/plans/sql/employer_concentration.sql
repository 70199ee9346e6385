-- All employers ranked by their distinct advert texts.
WITH employers AS (
    SELECT company, count(*) AS postings, count(DISTINCT body_text) AS adverts
    FROM raw_postings
    WHERE body_text <> '' AND company NOT IN ('', 'Pending', 'Unknown')
    GROUP BY company
)
SELECT *, row_number() OVER ranking AS rank, 100 * adverts / sum(adverts) OVER () AS pct,
       100 * sum(adverts) OVER ranking / sum(adverts) OVER () AS cumulative_pct
FROM employers
WINDOW ranking AS (ORDER BY adverts DESC, company)

-- Per skill, the records that list it and those whose advert mentions it.
WITH listed AS (SELECT DISTINCT id, unnest(skills) AS skill FROM structured_insights),
searches AS (
    SELECT skill, lower(skill) AS term, ' ' || lower(body_text) || ' ' AS text
    FROM listed JOIN raw_postings USING (id)
    WHERE skill <> ''
),
-- Marking every letter and digit on both sides keeps Unicode classes out of the per-row pattern.
marked AS (
    SELECT skill,
           regexp_replace(COLUMNS(['term', 'text']), '[\pL\pN]', chr(2) || '\0' || chr(3), 'g')
    FROM searches
)
SELECT skill, count(*) AS records,
       count(*) FILTER (regexp_matches(text, '[^\x03]' || regexp_escape(term) || '[^\x02]'))
           AS grounded,
       100 * (records - grounded) / records AS ungrounded_pct
FROM marked
GROUP BY skill

-- Jobs of one company and title in both languages.
SELECT company, title_key, count(*) FILTER (is_english) AS english,
       count(*) FILTER (NOT is_english) AS other,
       count(*) FILTER (is_english AND finnish_language_required) AS english_required,
       count(*) FILTER (NOT is_english AND finnish_language_required) AS other_required,
       count(DISTINCT finnish_language_required) = 2 AS conflict
FROM ({{_hydrated_postings}}) JOIN structured_insights USING (id)
WHERE company NOT IN ('', 'Pending', 'Unknown') AND title_key IS NOT NULL AND is_english IS NOT NULL
GROUP BY company, title_key
HAVING english > 0 AND other > 0

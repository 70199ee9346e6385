-- Coverage, unknown companies and places, title duplicates and the language requirement.
WITH postings AS (SELECT count(*) AS total FROM raw_postings),
texts AS (
    SELECT count(*) AS hydrated,
           count(*) FILTER (company = 'Unknown') AS no_company,
           count(DISTINCT company) AS companies,
           count(*) FILTER (location = 'Unknown') AS no_place, count(DISTINCT location) AS places,
           count(title_key) AS titled, count(DISTINCT title_key) AS titles
    FROM ({{_hydrated_postings}})
),
flags AS (
    SELECT count(*) AS records, count(*) FILTER (finnish_language_required) AS required,
           count(*) FILTER (NOT finnish_language_required) AS optional
    FROM structured_insights
)
SELECT section, metric, value::DOUBLE AS value
FROM postings, texts, flags, LATERAL (VALUES
    ('funnel', 'total', total),
    ('funnel', 'hydrated', hydrated),
    ('funnel', 'extracted', records),
    ('funnel', 'hydrated_pct', if(total = 0, 0, 100 * hydrated / total)),
    ('funnel', 'extracted_pct', if(total = 0, 0, 100 * records / total)),
    ('company', 'unknown', no_company),
    ('company', 'unknown_pct', if(hydrated = 0, 0, 100 * no_company / hydrated)),
    ('company', 'distinct', companies),
    ('location', 'unknown', no_place),
    ('location', 'unknown_pct', if(hydrated = 0, 0, 100 * no_place / hydrated)),
    ('location', 'distinct', places),
    ('duplicates', 'distinct_titles', titles),
    ('duplicates', 'duplicates', titled - titles),
    ('finnish', 'total', records),
    ('finnish', 'required', required),
    ('finnish', 'not_required', optional),
    ('finnish', 'unknown', records - required - optional),
    ('finnish', 'required_pct', if(records = 0, 0, 100 * required / records))
) AS figures(section, metric, value)

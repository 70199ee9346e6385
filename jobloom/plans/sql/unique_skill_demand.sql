-- The top skills with one record per advert text, beside their figures over all records.
WITH marked AS (
    SELECT skills, nullif(content_hash, '') IS NULL
           OR row_number() OVER (PARTITION BY content_hash ORDER BY scraped_at, id) = 1 AS kept
    FROM structured_insights LEFT JOIN raw_postings USING (id)
),
base AS (SELECT count(skills) FILTER (kept) AS kept_lists, count(skills) AS lists FROM marked),
counts AS (
    SELECT skill, count(*) FILTER (kept) AS unique_n, count(*) AS raw_n
    FROM (SELECT kept, unnest(skills) AS skill FROM marked)
    WHERE skill NOT IN {{_spoken_languages}}
    GROUP BY skill
)
SELECT row_number() OVER (ORDER BY unique_n DESC, skill)::INTEGER AS rank, skill,
       unique_n, ((20000 * unique_n + kept_lists) // (2 * kept_lists))::DOUBLE / 100 AS unique_pct,
       raw_n, ((20000 * raw_n + lists) // (2 * lists))::DOUBLE / 100 AS raw_pct
FROM counts, base
WHERE unique_n > 0
QUALIFY rank <= 10

-- Sets of two to four skills and tools that at least five records and 1% of all hold.
WITH base AS (SELECT count(*) AS total FROM structured_insights),
terms AS (
    SELECT id, term
    FROM (SELECT DISTINCT id, unnest(list_concat(skills, frameworks_tools)) AS term
          FROM structured_insights), base
    WHERE term IS NOT NULL
    QUALIFY 100 * count(*) OVER (PARTITION BY term) >= total
),
twos AS (
    SELECT id, [a.term, b.term] AS bundle FROM terms a JOIN terms b USING (id) WHERE a.term < b.term
),
threes AS (
    SELECT id, bundle || [term] AS bundle FROM twos JOIN terms USING (id) WHERE bundle[2] < term
),
fours AS (
    SELECT id, bundle || [term] AS bundle FROM threes JOIN terms USING (id) WHERE bundle[3] < term
),
counts AS (
    SELECT bundle, count(*) AS n
    FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
    GROUP BY bundle
)
SELECT bundle[1] AS term_1, bundle[2] AS term_2, coalesce(bundle[3], '') AS term_3,
       coalesce(bundle[4], '') AS term_4, len(bundle)::INTEGER AS size, n, 100 * n / total AS pct
FROM counts, base
WHERE n >= 5 AND 100 * n >= total

-- The ten most mentioned skills, as a share of the records that have a list.
WITH counts AS (
    SELECT skill, count(*) AS n
    FROM (SELECT unnest(skills) AS skill FROM structured_insights)
    WHERE skill NOT IN {{_spoken_languages}}
    GROUP BY skill
), base AS (SELECT count(skills) AS total FROM structured_insights)
SELECT row_number() OVER (ORDER BY n DESC, skill)::INTEGER AS rank, skill, n,
       ((20000 * n + total) // (2 * total))::DOUBLE / 100 AS pct
FROM counts, base
QUALIFY rank <= 10

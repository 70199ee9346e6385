-- The ten most mentioned frameworks and tools, as a share of the records that have a list.
WITH counts AS (
    SELECT tool, count(*) AS n
    FROM (SELECT unnest(frameworks_tools) AS tool FROM structured_insights)
    WHERE tool IS NOT NULL
    GROUP BY tool
), base AS (SELECT count(frameworks_tools) AS total FROM structured_insights)
SELECT row_number() OVER (ORDER BY n DESC, tool)::INTEGER AS rank, tool, n,
       ((20000 * n + total) // (2 * total))::DOUBLE / 100 AS pct
FROM counts, base
QUALIFY rank <= 10

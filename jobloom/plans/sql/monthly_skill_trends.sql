-- Each skill's share of a month's records, and its share in the month before.
WITH taken AS (
    SELECT id, skills, date_trunc('month', scraped_at)::DATE AS month
    FROM structured_insights JOIN raw_postings USING (id)
    WHERE skills IS NOT NULL
),
months AS (SELECT month, count(*) AS total FROM taken GROUP BY month),
shares AS (
    SELECT month, skill, count(DISTINCT id) AS n, 100 * count(DISTINCT id) / total AS pct
    FROM (SELECT id, month, unnest(skills) AS skill FROM taken) JOIN months USING (month)
    WHERE skill IS NOT NULL
    GROUP BY month, skill, total
)
SELECT now.*, CASE WHEN months.month IS NOT NULL THEN coalesce(earlier.pct, 0) END AS previous_pct
FROM shares now
LEFT JOIN months ON months.month = now.month - INTERVAL 1 MONTH
LEFT JOIN shares earlier ON earlier.month = months.month AND earlier.skill = now.skill

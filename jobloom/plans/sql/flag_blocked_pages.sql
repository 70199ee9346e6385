-- Answered fetches that are really stubs or login walls.
SELECT crawl_id, seq, reason IS NOT NULL AS blocked, reason
FROM (
    SELECT DISTINCT crawl_id, seq, CASE
        WHEN length(trim(coalesce(html, ''), {{_white_space}})) < 100 THEN 'too_short'
        WHEN html NOT ILIKE '%<h1%' AND html NOT ILIKE '%<body%' THEN 'no_markup'
        WHEN html ILIKE '%<form%' AND (html ILIKE '%login%' OR html ILIKE '%password%')
             AND (html ILIKE '%sign in%' OR html ILIKE '%login button%') THEN 'login_wall'
        END AS reason
    FROM fetch_log
    WHERE http_status = 200
)

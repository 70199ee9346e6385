-- Fetch attempts per clock hour, by kind of response.
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS attempts,
       count(*) FILTER (NOT b.blocked) AS served, count(*) FILTER (b.blocked) AS blocked,
       count(*) FILTER (http_status IN (403, 429, 503)) AS throttled,
       count(*) FILTER (http_status IS NULL) AS no_response,
       count(*) FILTER (http_status NOT IN (200, 403, 429, 503)) AS other
FROM (SELECT DISTINCT crawl_id, seq, ts, http_status FROM fetch_log)
LEFT JOIN ({{flag_blocked_pages}}) b USING (crawl_id, seq)
GROUP BY hour_start

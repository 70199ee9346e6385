-- Each distinct model reply with its verdict.
WITH replies AS (SELECT DISTINCT * FROM model_replies)
SELECT * FROM ({{_checked_replies}})

-- Whether each reply is valid, and if not, why.
SELECT reply_id, id, cause IS NULL AS valid, cause FROM ({{_checked_model_replies}})

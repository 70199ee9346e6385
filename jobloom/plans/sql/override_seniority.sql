-- Each record's seniority before and after its posting's title has had its say.
SELECT id, old_seniority, new_seniority AS seniority,
       new_seniority IS DISTINCT FROM old_seniority AS changed
FROM (
    SELECT id, seniority AS old_seniority, {{_seniority_by_title}} AS new_seniority
    FROM structured_insights JOIN raw_postings USING (id)
)

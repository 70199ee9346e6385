-- The record that each valid reply gives.
WITH answers AS (
    SELECT reply_id, id, flags, list_transform(texts, lambda value: value ->> '$') AS said,
           list_transform(lists, lambda value: list_filter(
               list_transform(value ->> '$[*]', lambda term: trim(term, {{_white_space}})),
               lambda term: term <> '')) AS terms
    FROM ({{_checked_model_replies}})
    WHERE cause IS NULL
)
SELECT reply_id, id, coalesce(standard.role_name, alias.standardized_role, 'Other')
           AS standardized_role,
       if(said[2] IN ('Junior', 'Mid', 'Senior', 'Lead'), said[2], 'Unknown') AS seniority,
       terms[1] AS skills, terms[2] AS frameworks_tools,
       flags[1] AS is_english, flags[2] AS finnish_language_required,
       if(said[3] IN ('0-2', '2-5', '5-10', '10+'), said[3], 'Not specified')
           AS years_experience_required,
       if(said[4] IN ('Remote', 'Hybrid', 'On-site'), said[4], 'Not specified')
           AS remote_work_available
FROM answers
LEFT JOIN (FROM role_names WHERE role_kind = 'role') standard ON standard.role_name = said[1]
LEFT JOIN (FROM role_names WHERE role_kind = 'alias') alias
       ON alias.role_name = trim(lower(said[1]), {{_white_space}})

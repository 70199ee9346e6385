-- The rows of a relation called replies, with the cause of their rejection and their JSON members.
WITH spans AS (SELECT *, regexp_extract(raw_output, '(?s)\{.*\}') AS span FROM replies),
objects AS (
    -- DuckDB's parser allows trailing commas, NaN and Infinity, so those are looked for apart.
    SELECT *, CASE WHEN json_valid(span) AND NOT regexp_matches(
        regexp_replace(span, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf') THEN span END
            AS object
    FROM spans
),
members AS (
    -- Reversed, so that the first match of a repeated key is its last value.
    SELECT *, list_reverse(json_keys(object)) AS names,
           list_reverse(json_extract(object, '$.*')) AS given
    FROM objects
),
fields AS (
    SELECT *,
           list_transform(['standardized_role', 'seniority', 'years_experience_required',
               'remote_work_available'],
                          lambda name: given[list_position(names, name)]) AS texts,
           list_transform(['skills', list_filter(
               ['frameworks_tools', 'tools_frameworks', 'tools', 'framework_tools', 'frameworks'],
               lambda name: list_contains(names, name))[1]],
               lambda name: given[list_position(names, name)]) AS lists,
           list_transform(['is_english', 'finnish_language_required'], lambda name: CASE
               WHEN regexp_full_match(given[list_position(names, name)],
                   '(?i)true|1|1\.0|"(1|t|y|true|yes|on)"')
               THEN true
               WHEN regexp_full_match(given[list_position(names, name)],
                   '(?i)false|0|0\.0|"(0|f|n|false|no|off)"')
               THEN false END) AS flags
    FROM members
)
SELECT *, CASE
    WHEN trim(coalesce(raw_output, ''), {{_white_space}}) = '' THEN 'no_reply'
    WHEN span = '' THEN 'no_json'
    WHEN object IS NULL THEN 'bad_json'
    WHEN len(list_filter(texts, lambda value: json_type(value) = 'VARCHAR')) < 4
      OR len(list_filter(lists, lambda value: json_type(value) = 'ARRAY'
                                AND list_has_all(['VARCHAR'], json_type(value, '$[*]')))) < 2
      OR list_count(flags) < 2 THEN 'bad_schema'
    END AS cause
FROM fields

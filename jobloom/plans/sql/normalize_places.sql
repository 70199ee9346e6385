-- The canonical city of each distinct location.
WITH names AS (
    SELECT map_from_entries(list((lower(place_name), official_name)) FILTER (place_kind = 'city'))
               AS cities,
           map_from_entries(list((place_name, official_name)) FILTER (place_kind = 'alias'))
               AS aliases,
           list(lower(place_name)) FILTER (place_kind = 'foreign') AS abroad
    FROM place_names
),
shortened AS (
    SELECT DISTINCT location, regexp_replace(
        regexp_replace(location, '(?i),?[\s\pZ]*Finland[\s\pZ]*$', ''),
        '(?i),?[\s\pZ]*ja[\s\pZ]*Kajaani\.?[\s\pZ]*$', '') AS text
    FROM raw_postings
    WHERE location IS NOT NULL
),
without_street AS (
    SELECT *, coalesce(CASE
        WHEN regexp_matches(text, '(?i)\p{Nd}{5}|\p{Nd}+[\s\pZ]+[\pL\pN_]+[\s\pZ]+(str|katu|tie)')
        THEN list_filter(regexp_extract_all(text, '[A-Za-zÄÖÅäöå]+'),
                         lambda word: coalesce(cities[lower(word)], aliases[word]) IS NOT NULL)[-1]
        END, text) AS place
    FROM shortened, names
),
listed AS (
    SELECT *, list_transform(string_split(place, ','), lambda entry: trim(entry, {{_white_space}}))
               AS entries
    FROM without_street
)
SELECT location, coalesce(
    aliases[first_entry],
    cities[lower(first_entry)],
    CASE WHEN list_contains(abroad, lower(first_entry)) THEN 'Unknown' END,
    list_any_value(list_transform(entries, lambda entry: cities[lower(entry)])),
    CASE WHEN regexp_matches(first_entry, '[ÄÖÅäöå]') THEN {{_first_entry_in_title_case}} END,
    'Unknown') AS city
FROM (SELECT *, entries[1] AS first_entry FROM listed)

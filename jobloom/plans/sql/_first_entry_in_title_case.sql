-- The column first_entry with each run of letters capitalised.
array_to_string(list_transform(
    regexp_extract_all(first_entry, '\pL+|\PL+'), lambda run: upper(run[1]) || lower(run[2:])), '')

list_transform(
    regexp_extract_all(',' || $value, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
    lambda field: CASE WHEN NOT starts_with(field, '"') THEN field
        ELSE replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
            || regexp_replace(field, '^"(?:[^"]|"")*"?', '') END)

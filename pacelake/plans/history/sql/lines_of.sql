SELECT *, CASE WHEN len(fields) >= 6 THEN {{number_text: fields[3]}} END AS lap_time_seconds
FROM (
    SELECT *, {{csv_fields: line}} AS fields
    FROM (
        SELECT * EXCLUDE (content, lines), unnest(lines) AS line, generate_subscripts(lines, 1)::INTEGER AS line_no
        FROM (
            SELECT *, regexp_split_to_array(regexp_replace(content, '\r?\n$', ''), '\r?\n') AS lines
            FROM $value WHERE content <> '')))

SELECT season, gp, session, line_no, fields[1] AS driver, {{number_text: fields[2]}} AS lap_number, lap_time_seconds,
    fields[4] AS track_status, {{number_text: fields[5]}} AS lap_position,
    coalesce(nullif(fields[6], ''), 'UNKNOWN') AS compound, {{number_text: fields[7]}} AS tyre_life,
    CASE lower(fields[8]) WHEN 'true' THEN true WHEN 'false' THEN false END AS fresh_tyre
FROM {{lines_of: {{current_files}}}}
WHERE lap_time_seconds IS NOT NULL

WITH lines AS (SELECT *, string_split(fields[3], ':') AS clock FROM {{lines_of: {{current_files}}}})
SELECT * FROM (
    SELECT msg_key, line_no, fields[1] AS driver, 1 AS lap_number,
        60 * {{number_text: clock[1]}} + {{number_text: clock[2]}} AS lap_time_seconds,
        '' AS track_status, fields[2] AS lap_position, '' AS compound, '' AS tyre_life, '' AS fresh_tyre
    FROM lines
    WHERE len(clock) = 2 AND msg_key IN (SELECT msg_key FROM lines WHERE line_no = 1 AND line = 'driver,position,time'))
WHERE lap_time_seconds IS NOT NULL

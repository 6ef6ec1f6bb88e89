WITH classes AS (
    SELECT msg_key,
        CASE WHEN line = '' THEN 'blank'
             WHEN line = 'Driver,LapNumber,LapTimeSeconds,TrackStatus,Position,Compound,TyreLife,FreshTyre'
                 THEN 'header'
             WHEN len(fields) < 6 THEN 'short'
             WHEN lap_time_seconds IS NULL THEN 'bad_time'
             ELSE 'valid' END AS class
    FROM {{lines_of: {{current_files}}}})
SELECT msg_key, msg_offset, count(class) AS lines,
    count(*) FILTER (class = 'blank') AS blank_lines, count(*) FILTER (class = 'header') AS header_lines,
    count(*) FILTER (class = 'short') AS short_lines, count(*) FILTER (class = 'bad_time') AS bad_time_lines,
    count(*) FILTER (class = 'valid') AS valid_lines
FROM {{current_files}} LEFT JOIN classes USING (msg_key)
GROUP BY ALL

WITH lines AS (
    SELECT *, list_transform(
        [driver, lap_number::VARCHAR, printf('%.3f', lap_time_ms / 1000), track_status, lap_position::VARCHAR,
            compound, tyre_life::VARCHAR, CASE fresh_tyre WHEN true THEN 'True' WHEN false THEN 'False' END],
        lambda field: CASE WHEN regexp_matches(field, '[,"\r\n]') THEN '"' || replace(field, '"', '""') || '"'
                           ELSE coalesce(field, '') END) AS fields
    FROM {{exported_laps}})
SELECT session_key, msg_key,
    'Driver,LapNumber,LapTimeSeconds,TrackStatus,Position,Compound,TyreLife,FreshTyre' || chr(13) || chr(10)
        || string_agg(array_to_string(fields, ',') || chr(13) || chr(10), ''
            ORDER BY driver_number, lap_number) AS msg_value,
    count(*) AS laps
FROM lines
GROUP BY session_key, msg_key

SELECT lap_row_id, concat_ws('_', season, session_key, driver_number, lap_number) AS id, circuit || '_2024' AS race,
    date_start AS race_date, circuit, latitude, longitude, altitude, driver, driver_number AS car_number, constructor,
    lap_number, coalesce(lap_position, -1) AS lap_position, (coalesce(pit_out_time, '') <> '')::INTEGER AS pit_stop,
    coalesce(stint, 1) AS pit_count, coalesce(round(pit_duration * 1000), 0) AS pit_time_ms,
    coalesce(lap_time_ms, 0) AS lap_time_ms
FROM laps
JOIN {{race_sessions}} USING (session_key)
JOIN {{located_meetings}} USING (meeting_key)
JOIN {{driver_entries}} USING (driver_number)
LEFT JOIN {{timed_stops}} USING (session_key, driver_number, lap_number)
WHERE season = 2024

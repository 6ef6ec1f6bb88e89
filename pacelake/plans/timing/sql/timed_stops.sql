SELECT session_key, driver_number, lap_number, pit_duration
FROM pit_stops WHERE lap_number IS NOT NULL AND pit_duration IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY session_key, driver_number, lap_number ORDER BY pit_row_id DESC) = 1

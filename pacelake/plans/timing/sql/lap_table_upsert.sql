SELECT session_key, driver_number, lap_number, lap_row_id, timezone('UTC', started_at) AS started_at, lap_time_ms,
    lap_position, pit_out_time, stint, track_status, compound, tyre_life, fresh_tyre
FROM laps
QUALIFY row_number() OVER (PARTITION BY session_key, driver_number, lap_number ORDER BY lap_row_id DESC) = 1

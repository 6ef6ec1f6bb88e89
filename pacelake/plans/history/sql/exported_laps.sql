SELECT session_key, season || '_' || event_name || '_' || session AS msg_key, event_name, driver_number, lap_number,
    driver, lap_time_ms, track_status, lap_position, compound, tyre_life, fresh_tyre
FROM {{session_backfill_plan}} JOIN {{lap_table_upsert}} USING (session_key)
LEFT JOIN {{driver_entries}} USING (driver_number)
WHERE status = 'ready'

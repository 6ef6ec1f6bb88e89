SELECT session_key, driver_number, lap_number, pit_duration,
    CASE WHEN lap_row_id IS NULL THEN 'no_lap' WHEN pit_duration IS NULL THEN 'untimed' ELSE 'unflagged' END AS problem
FROM {{lap_table_upsert}} FULL JOIN {{timed_stops}} USING (session_key, driver_number, lap_number)
WHERE session_key IN (SELECT session_key FROM {{race_sessions}})
    AND (coalesce(pit_out_time, '') <> '') <> (pit_duration IS NOT NULL)

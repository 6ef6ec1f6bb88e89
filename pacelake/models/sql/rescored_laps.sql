SELECT id, race, race_date, circuit, driver, constructor, lap_number, lap_time_ms
FROM {{lap_events}}
QUALIFY lap_row_id = max(lap_row_id) OVER (PARTITION BY id)

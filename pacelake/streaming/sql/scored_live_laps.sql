SELECT id, race, race_date, circuit, driver, constructor, lap_number, lap_time_ms FROM {{latest_live_laps}}

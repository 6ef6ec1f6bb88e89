SELECT msg_offset, id, race_code, circuit_code, latitude, longitude, altitude, driver_code, car_number,
    constructor_code,
    coalesce(driver_avg, 15.0) AS avg_driver_finish, coalesce(constructor_avg, 10.0) AS avg_constructor_finish,
    lap_number, lap_position, pit_stop, pit_count, pit_time_ms
FROM {{coded: {{lap_messages_parse}}}}
LEFT JOIN {{historical_finish_averages}} ON driver_name = driver AND constructor_name = constructor
WHERE id IS NOT NULL

SELECT row_id, data_split,
    {{min_max_scaled: race_code}} AS race,
    {{min_max_scaled: circuit_code}} AS circuit,
    {{min_max_scaled: latitude}} AS latitude,
    {{min_max_scaled: longitude}} AS longitude,
    {{min_max_scaled: altitude}} AS altitude,
    {{min_max_scaled: driver_code}} AS driver,
    {{min_max_scaled: car_number}} AS car_number,
    {{min_max_scaled: constructor_code}} AS constructor,
    {{min_max_scaled: avg_driver_finish}} AS avg_driver_finish,
    {{min_max_scaled: avg_constructor_finish}} AS avg_constructor_finish,
    {{min_max_scaled: lap_number}} AS lap_number,
    {{min_max_scaled: lap_position}} AS lap_position,
    {{min_max_scaled: pit_stop}} AS pit_stop,
    {{min_max_scaled: pit_count}} AS pit_count,
    {{min_max_scaled: pit_time_ms}} AS pit_time_ms,
    lap_time_ms
FROM {{coded: {{training_rows}}}}

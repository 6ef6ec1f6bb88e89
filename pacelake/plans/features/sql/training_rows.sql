SELECT * REPLACE (
    {{nan_to_null: latitude}} AS latitude,
    {{nan_to_null: longitude}} AS longitude,
    {{nan_to_null: altitude}} AS altitude,
    {{nan_to_null: avg_driver_finish}} AS avg_driver_finish,
    {{nan_to_null: avg_constructor_finish}} AS avg_constructor_finish,
    {{nan_to_null: pit_time_ms}} AS pit_time_ms)
FROM training_laps

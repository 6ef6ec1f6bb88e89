WITH kept AS (
    SELECT row_id, t.data_split, race_id, t.driver, t.lap_number, t.lap_time_ms AS target,
        [s.race, s.circuit, s.latitude, s.longitude, s.altitude, s.driver, s.car_number, s.constructor,
            s.avg_driver_finish, s.avg_constructor_finish, s.lap_number, s.lap_position, s.pit_stop, s.pit_count,
            s.pit_time_ms] AS scaled
    FROM training_laps t JOIN {{features_min_max_scaled}} s USING (row_id)
    WHERE t.driver IS NOT NULL AND t.lap_number IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY t.data_split, race_id, t.driver, t.lap_number))
SELECT * EXCLUDE (scaled), list(row_id) OVER earlier AS window_row_ids, list(scaled) OVER earlier AS features
FROM kept
WINDOW earlier AS (PARTITION BY data_split, race_id, driver ORDER BY lap_number
    ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 5

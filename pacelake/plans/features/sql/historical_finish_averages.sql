WITH results AS (
    SELECT driver, constructor, lap_position
    FROM training_laps
    WHERE driver IS NOT NULL AND constructor IS NOT NULL AND lap_number IS NOT NULL AND lap_position > 0
    QUALIFY row_number() OVER (PARTITION BY race_id, driver ORDER BY lap_number DESC, row_id DESC) = 1)
SELECT DISTINCT driver AS driver_name, constructor AS constructor_name,
    avg(lap_position) OVER (PARTITION BY driver) AS driver_avg,
    avg(lap_position) OVER (PARTITION BY constructor) AS constructor_avg,
    count(*) OVER (PARTITION BY driver, constructor) AS races
FROM results

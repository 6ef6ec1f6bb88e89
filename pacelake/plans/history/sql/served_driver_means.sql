SELECT driver, avg_lap_time::FLOAT AS avg_lap_time
FROM {{lap_stats}}
WHERE is_total AND length(driver) BETWEEN 1 AND 255 AND isfinite(try_cast(avg_lap_time AS FLOAT))

SELECT gp, driver, count(*) AS laps, min(lap_time_seconds) AS fastest_lap_time,
    rank() OVER (PARTITION BY gp ORDER BY min(lap_time_seconds))::INTEGER AS lap_rank
FROM {{lake_laps}}
WHERE season = '2024' AND session = 'R'
GROUP BY gp, driver

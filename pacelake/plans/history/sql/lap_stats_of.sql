SELECT driver, CASE WHEN is_total THEN 'ALL' ELSE compound END AS compound, is_total,
    count(*) AS laps, avg(lap_time_seconds) AS avg_lap_time, min(lap_time_seconds) AS fastest_lap_time
FROM (SELECT *, unnest([false, true]) AS is_total FROM $value)
GROUP BY 1, 2, 3

SELECT pieces[1] || '_' || pieces[2] AS race_key, pieces[3] AS car,
    last(driver ORDER BY lap_number, msg_offset) AS driver, max(lap_number) AS last_lap,
    last(lap_position ORDER BY lap_number, msg_offset) AS lap_position,
    count(*) AS laps, count(*) FILTER (pit_stop = 1) AS pit_stops,
    avg(lap_time_ms) FILTER (lap_time_ms > 0) AS avg_lap_ms, min(lap_time_ms) FILTER (lap_time_ms > 0) AS fastest_lap_ms
FROM (SELECT *, string_split(id, '_') AS pieces FROM {{latest_live_laps}})
WHERE len(pieces) = 4 AND lap_number IS NOT NULL
GROUP BY 1, 2

SELECT CASE grouping(circuit, driver) WHEN 1 THEN 'circuit' WHEN 2 THEN 'driver' ELSE 'all' END AS scope,
    coalesce(circuit, driver) AS name, count(*) AS laps
FROM {{latest_live_laps}}
WHERE lap_time_ms > 0
GROUP BY GROUPING SETS ((circuit), (driver), ())

SELECT session_key, driver_number, stint,
    coalesce(first(compound ORDER BY lap_number) FILTER (compound <> ''), 'UNKNOWN') AS compound,
    count(*) AS laps, avg(lap_time_ms) AS avg_lap_ms,
    CASE WHEN count(DISTINCT tyre_life) < 2 THEN NULL
         WHEN abs(regr_slope(lap_time_ms, tyre_life)) < 0.000001 THEN 0
         ELSE regr_slope(lap_time_ms, tyre_life) END AS ms_per_lap
FROM {{race_laps}}
WHERE lap_number > 1 AND track_status = '1' AND coalesce(pit_out_time, '') = '' AND lap_time_ms > 0
    AND stint IS NOT NULL AND tyre_life IS NOT NULL
GROUP BY session_key, driver_number, stint

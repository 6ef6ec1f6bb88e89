WITH seen AS (SELECT * FROM {{weather_readings}} WHERE kind = 'current' AND is_rain IS NOT NULL),
matched AS (
    SELECT m.list_no, lap_time_ms, is_rain, temp_k
    FROM {{race_laps}} JOIN {{listed_meetings}} m USING (meeting_key)
    LEFT JOIN seen ON seen.list_no = m.list_no AND valid_at BETWEEN started_at - INTERVAL 60 MINUTE AND started_at
    WHERE lap_time_ms > 0 AND m.list_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lap_row_id ORDER BY valid_at DESC, payload_id DESC) = 1)
SELECT list_no, CASE is_rain WHEN true THEN 'wet' WHEN false THEN 'dry' ELSE 'unknown' END AS conditions,
    count(*) AS laps, avg(lap_time_ms) AS avg_lap_ms, min(lap_time_ms) AS fastest_lap_ms, avg(temp_k) AS avg_temp_k
FROM matched
GROUP BY 1, 2

WITH results AS (
    SELECT session_key, count(*) AS cars, max(driver_number) FILTER (finish_position = 1) AS winner_number,
        max(driver) FILTER (finish_position = 1) AS winner, min(best_lap_ms) AS fastest_lap_ms
    FROM {{race_classification}} GROUP BY 1),
stop_counts AS (
    SELECT session_key, count(DISTINCT (driver_number, lap_number)) AS stops
    FROM pit_stops WHERE lap_number IS NOT NULL AND pit_duration IS NOT NULL GROUP BY 1)
SELECT session_key, r.season, event_name, r.starts_at, cars, winner_number, winner, fastest_lap_ms,
    coalesce(stops, 0) AS stops, avg_temp_k, rain_readings, posts_during, positive_during, negative_during
FROM results
JOIN {{race_sessions}} r USING (session_key)
LEFT JOIN {{listed_meetings}} m USING (meeting_key)
LEFT JOIN stop_counts USING (session_key)
LEFT JOIN {{race_buzz}} USING (session_key)
LEFT JOIN {{weather_daily_summary}} w ON w.list_no = m.list_no AND reading_day = r.starts_at::DATE

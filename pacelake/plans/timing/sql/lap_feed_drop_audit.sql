SELECT season, outcome, count(*) AS lap_rows, count(DISTINCT session_key) AS sessions,
    count(DISTINCT driver_number) AS cars
FROM (
    SELECT season, session_key, driver_number,
        CASE WHEN season IS NULL THEN 'no_session'
             WHEN season <> 2024 THEN 'other_season'
             WHEN session_type IS DISTINCT FROM 'Race' THEN 'not_race'
             WHEN meeting_key NOT IN (SELECT meeting_key FROM meetings) THEN 'no_meeting'
             WHEN driver_number NOT IN (SELECT driver_number FROM drivers) THEN 'no_driver'
             ELSE 'published' END AS outcome
    FROM laps LEFT JOIN (SELECT DISTINCT * FROM track_sessions) USING (session_key))
GROUP BY ALL

SELECT session_key, driver_number, finish_position
FROM {{race_classification}} JOIN {{race_sessions}} USING (session_key)
WHERE season = 2024

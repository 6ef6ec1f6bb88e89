SELECT *, rank() OVER (PARTITION BY season ORDER BY median_seconds)::INTEGER AS season_rank
FROM (
    SELECT season, constructor, count(*) AS stops, min(pit_duration) AS fastest_seconds,
        list(pit_duration ORDER BY pit_duration)[(count(*) + 1) // 2] AS median_seconds
    FROM {{timed_stops}} JOIN {{race_sessions}} USING (session_key) JOIN {{driver_entries}} USING (driver_number)
    WHERE constructor IS NOT NULL
    GROUP BY season, constructor)

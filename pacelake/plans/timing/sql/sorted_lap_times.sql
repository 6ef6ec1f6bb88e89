SELECT season, session_type, coalesce(nullif(compound, ''), 'UNKNOWN') AS compound,
    list(lap_time_ms ORDER BY lap_time_ms) AS times
FROM {{lap_table_upsert}} JOIN (SELECT DISTINCT * FROM track_sessions) USING (session_key)
WHERE lap_time_ms > 0
GROUP BY 1, 2, 3

WITH runs AS (
    SELECT session_key, driver_number, max(lap_number) AS last_lap,
        first(lap_position ORDER BY lap_number) FILTER (lap_position > 0) AS first_position,
        last(lap_position ORDER BY lap_number) FILTER (lap_position > 0) AS last_position,
        min(lap_time_ms) FILTER (lap_time_ms > 0) AS best_lap_ms
    FROM {{race_laps}} GROUP BY ALL)
SELECT session_key, driver_number, driver, constructor, last_lap,
    row_number() OVER (
        PARTITION BY session_key
        ORDER BY last_lap DESC, last_position NULLS LAST, driver_number)::INTEGER AS finish_position,
    first_position - finish_position AS places_gained, best_lap_ms
FROM runs LEFT JOIN {{driver_entries}} USING (driver_number)

WITH season_laps AS (SELECT * FROM {{race_laps}} WHERE season = 2024)
SELECT a.session_key, a.driver_number, a.lap_number, coalesce(b.pit_out_time, '') <> '' AS pits_next
FROM season_laps a
JOIN season_laps b ON b.session_key = a.session_key AND b.driver_number = a.driver_number
    AND b.lap_number = a.lap_number::BIGINT + 1

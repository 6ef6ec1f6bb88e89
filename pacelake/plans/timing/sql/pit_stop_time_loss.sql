WITH clear AS (
    SELECT *, coalesce(pit_out_time, '') <> '' AS pits
    FROM {{race_laps}} WHERE lap_number > 1 AND track_status = '1' AND lap_time_ms > 0),
usual AS (SELECT session_key, driver_number, avg(lap_time_ms) AS usual_ms FROM clear WHERE NOT pits GROUP BY ALL)
SELECT {{folded: circuit_short_name}} AS circuit, count(*) AS stops, avg(lap_time_ms - usual_ms) AS avg_loss_ms
FROM clear
JOIN usual USING (session_key, driver_number)
JOIN (SELECT DISTINCT meeting_key, circuit_short_name FROM meetings) USING (meeting_key)
WHERE pits
GROUP BY 1

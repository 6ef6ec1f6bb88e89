WITH stints AS (
    SELECT meeting_key, session_key, driver_number, stint,
        coalesce(first(compound ORDER BY lap_number) FILTER (compound <> ''), 'UNKNOWN') AS tyre
    FROM {{race_laps}} WHERE stint IS NOT NULL GROUP BY ALL),
strategies AS (
    SELECT meeting_key, session_key, driver_number, string_agg(tyre, '>' ORDER BY stint) AS strategy
    FROM stints GROUP BY ALL)
SELECT {{folded: circuit_short_name}} AS circuit, strategy, count(*) AS runs,
    count(*) FILTER (finish_position = 1) AS wins, avg(finish_position) AS avg_finish
FROM strategies
JOIN {{race_classification}} USING (session_key, driver_number)
JOIN (SELECT DISTINCT * FROM meetings) USING (meeting_key)
GROUP BY 1, 2

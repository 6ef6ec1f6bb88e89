WITH both_kinds AS (
    SELECT season, driver, compound, lap_time_seconds FROM {{lake_laps}}
    UNION ALL
    SELECT split_part(msg_key, '_', 1), driver, 'UNKNOWN', lap_time_seconds FROM {{race_results_convert}})
SELECT season, driver, CASE WHEN is_total THEN 'ALL' ELSE compound END AS compound, is_total,
    count(*) AS laps, avg(lap_time_seconds) AS avg_lap_time, min(lap_time_seconds) AS fastest_lap_time
FROM (SELECT *, unnest([false, true]) AS is_total FROM both_kinds)
GROUP BY 1, 2, 3, 4

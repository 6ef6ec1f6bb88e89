SELECT session_key, driver_number, starts_at, constructor, count(*) OVER own AS prior_races,
    coalesce(avg(finish_position) OVER own, 15.0) AS avg_driver_finish,
    coalesce(if(constructor IS NULL, NULL, avg(finish_position) OVER team), 10.0) AS avg_constructor_finish
FROM {{race_classification}} JOIN {{race_sessions}} USING (session_key)
WHERE starts_at IS NOT NULL
WINDOW own AS (PARTITION BY driver_number ORDER BY epoch_us(starts_at)
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    team AS (PARTITION BY constructor ORDER BY epoch_us(starts_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)

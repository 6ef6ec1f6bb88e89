WITH timed AS (SELECT * FROM {{lake_laps}} WHERE lap_time_seconds > 0),
qualifying AS (
    SELECT season, gp, driver, min(lap_time_seconds) AS qualifying_best,
        rank() OVER (PARTITION BY season, gp ORDER BY min(lap_time_seconds))::INTEGER AS qualifying_rank
    FROM timed WHERE session = 'Q' GROUP BY season, gp, driver),
race AS (
    SELECT season, gp, driver, count(*) AS race_laps, median(lap_time_seconds) AS race_median
    FROM timed WHERE session = 'R' GROUP BY ALL)
SELECT *, race_median / qualifying_best AS pace_ratio FROM qualifying JOIN race USING (season, gp, driver)

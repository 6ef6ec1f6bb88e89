WITH RECURSIVE entries AS (
    SELECT session_key, driver_number, min(lap_time_ms) AS best
    FROM {{lap_table_upsert}} WHERE lap_time_ms > 0 GROUP BY ALL),
ratings AS (
    SELECT 0 AS iteration, driver_number, count(*) AS sessions, 1::DOUBLE AS rating FROM entries GROUP BY driver_number
    UNION ALL
    SELECT iteration + 1, driver_number, count(*), avg(best / pace)
    FROM (
        SELECT iteration, driver_number, best, avg(best / rating) OVER (PARTITION BY session_key) AS pace
        FROM entries JOIN ratings USING (driver_number) WHERE iteration < 10)
    GROUP BY iteration, driver_number)
SELECT driver_number, sessions, rating FROM ratings WHERE iteration = 10

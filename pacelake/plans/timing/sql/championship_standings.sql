WITH totals AS (
    SELECT season, driver_number, driver, constructor, count(*) AS races,
        count(*) FILTER (finish_position = 1) AS wins, count(*) FILTER (finish_position <= 3) AS podiums,
        sum(coalesce([25, 18, 15, 12, 10, 8, 6, 4, 2, 1][finish_position], 0))::BIGINT AS points
    FROM {{race_classification}} JOIN {{race_sessions}} USING (session_key)
    GROUP BY ALL)
SELECT season, driver_number, races, wins, podiums, points,
    rank() OVER (PARTITION BY season ORDER BY points DESC, wins DESC, podiums DESC)::INTEGER AS season_rank,
    driver, constructor
FROM totals

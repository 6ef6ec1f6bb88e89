SELECT list_no, valid_at::DATE AS reading_day, count(*) AS readings, count(*) FILTER (is_rain) AS rain_readings,
    min(temp_k) AS min_temp_k, max(temp_k) AS max_temp_k, avg(temp_k) AS avg_temp_k, max(wind_speed) AS max_wind_speed
FROM (
    SELECT * FROM {{weather_readings}} WHERE kind <> 'forecast'
    QUALIFY row_number() OVER (PARTITION BY list_no, valid_at ORDER BY payload_id DESC, item_no DESC) = 1)
GROUP BY 1, 2

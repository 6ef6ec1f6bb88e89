SELECT list_no, valid_at, timezone('UTC', fetched_at) AS fetched_at, payload_id, temp_k, wind_speed, pop, is_rain
FROM {{weather_readings}} JOIN weather_payloads USING (payload_id)
WHERE kind = 'forecast'
QUALIFY row_number() OVER (PARTITION BY list_no, valid_at ORDER BY fetched_at DESC, payload_id DESC, item_no DESC) = 1

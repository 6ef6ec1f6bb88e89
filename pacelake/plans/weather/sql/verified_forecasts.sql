WITH measured AS (
    SELECT *, date_trunc('hour', valid_at) AS hour_start FROM {{weather_readings}} WHERE temp_k IS NOT NULL),
observed AS (
    SELECT list_no, hour_start, avg(temp_k) AS observed_temp_k, coalesce(bool_or(is_rain), false) AS is_wet
    FROM measured WHERE kind <> 'forecast' GROUP BY ALL)
SELECT measured.*, observed_temp_k, is_wet, epoch_us(valid_at) - epoch_us(fetched_at) AS lead_micros
FROM measured JOIN observed USING (list_no, hour_start) JOIN weather_payloads USING (payload_id)
WHERE kind = 'forecast' AND lead_micros >= 0

SELECT payload_id, item_no, list_no, valid_at, observed_temp_k, is_wet
FROM {{verified_forecasts}}
WHERE year(valid_at) >= 2024

SELECT driver, constructor, count(*) AS messages, min(msg_offset) AS first_offset, count(races) > 0 AS has_averages
FROM {{lap_messages_parse}}
LEFT JOIN {{historical_finish_averages}} ON driver_name = driver AND constructor_name = constructor
WHERE well_formed
GROUP BY ALL

SELECT DISTINCT id, lap_position, pit_stop, pit_count, pit_time_ms, lap_time_ms
FROM {{lap_messages_parse}}
WHERE id IS NOT NULL

SELECT * FROM {{lap_messages_parse}}
WHERE id IS NOT NULL
QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY id)

SELECT * FROM {{accepted_files}}
QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY msg_key)

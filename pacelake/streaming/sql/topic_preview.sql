SELECT topic, msg_offset, msg_key, msg_value, timezone('UTC', sent_at) AS sent_at,
    count(*) OVER (PARTITION BY topic) AS total_messages
FROM (
    SELECT 'session_messages' AS topic, * FROM session_messages
    UNION ALL BY NAME SELECT 'lap_messages' AS topic, * FROM lap_messages
    UNION ALL BY NAME SELECT 'post_messages' AS topic, * FROM post_messages)
QUALIFY row_number() OVER (PARTITION BY topic ORDER BY msg_offset) <= 5

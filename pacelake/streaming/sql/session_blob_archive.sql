SELECT m.msg_offset,
    CASE WHEN m.msg_key IS NULL THEN 'no_key'
         WHEN msg_value IS NULL THEN 'no_value'
         WHEN season IS NULL THEN 'bad_key'
         WHEN m.msg_offset IN (SELECT msg_offset FROM {{current_files}}) THEN 'stored'
         ELSE 'superseded' END AS outcome,
    'historical/' || season || '/' || gp || '/' || session || '.csv' AS path, strlen(msg_value) AS size_bytes
FROM session_messages m LEFT JOIN {{accepted_files}} USING (msg_offset)

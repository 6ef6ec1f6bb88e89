SELECT msg_key, msg_offset, msg_value AS content, pieces[1] AS season, pieces[2] AS gp, pieces[3] AS session
FROM (SELECT *, string_split(msg_key, '_') AS pieces FROM session_messages)
WHERE msg_value IS NOT NULL AND len(pieces) = 3 AND NOT list_contains(pieces, '')

SELECT CASE WHEN {{json_body: msg_value}} IS NULL THEN 'quarantined' ELSE 'stored' END AS outcome,
    count(*) AS ledger_messages, count(*) AS found_messages,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM post_messages
GROUP BY 1

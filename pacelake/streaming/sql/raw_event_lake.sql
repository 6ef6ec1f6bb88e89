SELECT topic, timezone('UTC', sent_at)::DATE AS sent_day, count(*) AS messages,
    count(*) - count(msg_value) AS null_values,
    sum(coalesce(strlen(msg_value), 0))::BIGINT AS value_bytes,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM (SELECT 'lap_messages' AS topic, * FROM lap_messages UNION ALL SELECT 'post_messages', * FROM post_messages)
GROUP BY 1, 2

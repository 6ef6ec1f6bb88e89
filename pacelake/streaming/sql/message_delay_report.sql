WITH stamps AS (
    SELECT 'lap_messages' AS topic, msg_offset, timezone('UTC', sent_at) AS sent_at FROM lap_messages
    UNION ALL
    SELECT 'post_messages', msg_offset, timezone('UTC', sent_at) FROM post_messages),
delays AS (
    SELECT *, (max(epoch_us(sent_at)) OVER (PARTITION BY topic ORDER BY msg_offset) - epoch_us(sent_at)) / 1e6 AS delay
    FROM stamps)
SELECT topic, sent_at::DATE AS sent_day, count(*) AS messages,
    count(*) FILTER (delay > 60) AS over_a_minute, count(*) FILTER (delay > 3600) AS over_an_hour,
    count(*) FILTER (delay > 86400) AS over_a_day, max(delay) AS max_delay_seconds
FROM delays
GROUP BY 1, 2

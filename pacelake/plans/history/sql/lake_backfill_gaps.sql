WITH tasks AS (
    SELECT meeting_key, session, event_name, season || '_' || event_name || '_' || session AS msg_key
    FROM (SELECT *, unnest(['Q', 'R']) AS session FROM {{past_events}})),
sizes AS (SELECT season || '_' || gp || '_' || session AS msg_key, count(*) AS lines FROM {{lake_laps}} GROUP BY ALL)
SELECT meeting_key, tasks.session, msg_key, msg_offset, coalesce(lines, 0) AS laps,
    CASE WHEN event_name = '' OR contains(event_name, '_') THEN 'bad_key'
         WHEN msg_offset IS NULL THEN 'missing'
         WHEN lines IS NULL THEN 'no_laps'
         ELSE 'landed' END AS state
FROM tasks LEFT JOIN {{current_files}} USING (msg_key) LEFT JOIN sizes USING (msg_key)

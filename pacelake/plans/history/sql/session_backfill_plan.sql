WITH first_sessions AS (
    SELECT meeting_key, session_type[1] AS session, session_key, {{time_text: date_start}} AS starts_at
    FROM track_sessions WHERE session_type IN ('Qualifying', 'Race')
    QUALIFY row_number() OVER (PARTITION BY meeting_key, session_type ORDER BY session_key) = 1)
SELECT meeting_key, session, season, event_name,
    row_number() OVER (PARTITION BY season ORDER BY round_number NULLS LAST, meeting_key, session) AS task_no,
    session_key,
    CASE WHEN session_key IS NULL THEN 'no_session'
         WHEN starts_at IS NULL THEN 'no_date'
         WHEN starts_at::DATE > DATE '2024-09-01' THEN 'future'
         WHEN session_key NOT IN (SELECT session_key FROM laps) THEN 'no_laps'
         ELSE 'ready' END AS status
FROM (SELECT *, unnest(['Q', 'R']) AS session FROM {{past_events}})
LEFT JOIN first_sessions USING (meeting_key, session)

SELECT DISTINCT session_key, meeting_key, season, date_start, {{time_text: date_start}} AS starts_at
FROM track_sessions WHERE session_type = 'Race'

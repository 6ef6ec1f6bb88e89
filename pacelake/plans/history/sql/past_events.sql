SELECT DISTINCT meeting_key, season, round_number, event_name,
    coalesce(event_date, session5_date, session4_date, session3_date) AS held_on
FROM meetings
WHERE season BETWEEN 2018 AND 2024
    AND NOT contains(lower(event_name), 'pre-season') AND NOT contains(lower(event_name), 'test')
    AND (held_on IS NULL OR held_on <= DATE '2024-09-01')

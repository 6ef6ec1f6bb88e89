WITH landed AS (
    SELECT msg_value AS content
    FROM {{historical_session_export}}
    WHERE regexp_full_match(msg_key, '[^_]+_[^_]+_[^_]+')
    QUALIFY session_key = max(session_key) OVER (PARTITION BY msg_key)),
landed_laps AS (
    SELECT fields[1] AS driver, coalesce(nullif(fields[6], ''), 'UNKNOWN') AS compound, lap_time_seconds
    FROM {{lines_of: SELECT * FROM landed}}
    WHERE lap_time_seconds IS NOT NULL)
SELECT * FROM {{lap_stats_of: SELECT * FROM landed_laps}}

WITH revisions AS (
    SELECT msg_offset, msg_key, lag(msg_offset) OVER versions AS previous_offset,
        content = lag(content) OVER versions AS is_identical
    FROM {{accepted_files}}
    WINDOW versions AS (PARTITION BY msg_key ORDER BY msg_offset)
    QUALIFY previous_offset IS NOT NULL),
copies AS (
    SELECT msg_offset, line, row_number() OVER (PARTITION BY msg_offset, line) AS copy_no
    FROM {{lines_of: {{accepted_files}}}} WHERE lap_time_seconds IS NOT NULL),
sizes AS (SELECT msg_offset, count(*) AS lines FROM copies GROUP BY ALL),
shared AS (
    SELECT r.msg_offset, count(*) AS lines
    FROM revisions r
    JOIN copies n ON n.msg_offset = r.msg_offset
    JOIN copies o ON o.msg_offset = r.previous_offset AND o.line = n.line AND o.copy_no = n.copy_no
    GROUP BY ALL)
SELECT r.msg_offset, msg_key, previous_offset, coalesce(s.lines, 0) AS kept,
    coalesce(n.lines, 0) - kept AS added, coalesce(o.lines, 0) - kept AS removed, is_identical
FROM revisions r
LEFT JOIN shared s ON s.msg_offset = r.msg_offset
LEFT JOIN sizes n ON n.msg_offset = r.msg_offset
LEFT JOIN sizes o ON o.msg_offset = r.previous_offset

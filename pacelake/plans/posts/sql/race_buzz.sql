WITH races AS (
    SELECT DISTINCT session_key, starts_at,
        regexp_replace(lower(circuit_short_name), '\P{L}', '', 'g') || 'gp' AS race_tag
    FROM {{race_sessions}} r JOIN meetings USING (meeting_key)
    WHERE r.season = 2024 AND starts_at IS NOT NULL AND circuit_short_name IS NOT NULL),
uses AS (SELECT unnest(tags) AS tag, posted_at, sentiment FROM {{archive_posts}})
SELECT session_key, starts_at, race_tag,
    count(*) FILTER (posted_at < starts_at) AS posts_before,
    count(*) FILTER (posted_at >= starts_at) AS posts_during,
    count(*) FILTER (posted_at >= starts_at AND sentiment = 'positive') AS positive_during,
    count(*) FILTER (posted_at >= starts_at AND sentiment = 'negative') AS negative_during
FROM races
LEFT JOIN uses ON tag = race_tag AND posted_at >= starts_at - INTERVAL 2 HOUR
    AND posted_at < starts_at + INTERVAL 2 HOUR
GROUP BY ALL

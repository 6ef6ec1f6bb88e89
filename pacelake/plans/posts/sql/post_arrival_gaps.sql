SELECT *, CASE WHEN gap_seconds < 0.1 THEN 0.1 WHEN gap_seconds > 5 THEN 5 ELSE gap_seconds END AS delay_seconds
FROM (
    SELECT post_no, posted_at,
        (epoch_us(posted_at) - epoch_us(lag(posted_at) OVER (ORDER BY post_no))) / 1e6 AS gap_seconds
    FROM {{archive_posts}})

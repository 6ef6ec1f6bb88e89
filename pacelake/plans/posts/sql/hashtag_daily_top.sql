SELECT post_day, hashtag, count(*) AS posts, count(DISTINCT user_name) AS authors,
    row_number() OVER (PARTITION BY post_day ORDER BY count(*) DESC, hashtag)::INTEGER AS day_rank
FROM (SELECT posted_at::DATE AS post_day, unnest(tags) AS hashtag, user_name FROM {{archive_posts}})
WHERE post_day IS NOT NULL
GROUP BY post_day, hashtag
QUALIFY day_rank <= 10

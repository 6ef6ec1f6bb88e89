SELECT hashtag, count(*) AS posts, count(DISTINCT user_name) AS authors
FROM (
    SELECT user_name, unnest(tags) AS hashtag FROM {{archive_posts}}
    UNION ALL
    SELECT user_name, unnest({{tags_in: hashtags}}) FROM {{live_posts}})
GROUP BY hashtag

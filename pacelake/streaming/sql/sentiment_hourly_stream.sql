SELECT date_trunc('hour', posted_at) AS hour_start, sentiment, count(*) AS posts,
    count(*) FILTER (is_retweet) AS reposts,
    sum(coalesce(followers, 0))::BIGINT AS reach
FROM (SELECT DISTINCT msg_value, posted_at, sentiment, is_retweet, followers FROM {{live_posts}})
WHERE posted_at IS NOT NULL
GROUP BY 1, 2

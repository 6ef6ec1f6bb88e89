SELECT user_name, msg_offset, user_location, followers, verified,
    min(sent_at) OVER (PARTITION BY user_name) AS first_seen_at, sent_at AS last_seen_at,
    count(*) OVER (PARTITION BY user_name) AS messages
FROM {{live_posts}}
WHERE user_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY sent_at DESC, msg_offset DESC) = 1
